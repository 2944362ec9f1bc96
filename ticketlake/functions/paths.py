"""Lake paths and file identity: object keys, URLs, tags and batch names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def output_key(path: Column, folder_prefix: str) -> Column:
    """Lake key an input file is extracted to: its path with the extension ``.parquet``.

    ``path`` is relative to the feed's input folder, so equal names in two folders differ.
    """
    return F.concat(F.lit(folder_prefix), F.regexp_replace(path, r"\.[^./]*$", ""), F.lit(".parquet"))


def under(path: Column, root: str) -> Column:
    """``path`` relative to ``root``; unchanged when it lies elsewhere."""
    plain = re.sub(r"^file:(//)?", "", root.rstrip("/")) + "/"
    # Naming ``path`` once lets Spark work it out once for a row.
    return F.regexp_replace(path, "^" + re.escape(plain), "")


def make_url(bucket_url: str, key: Column) -> Column:
    """Full URL of an object key in the bucket."""
    return F.concat(F.lit(bucket_url), key)


def key_of_url(url: Column, bucket_url: str) -> Column:
    """Object key of a URL in the bucket, or NULL when the URL names another place."""
    return F.when(url.startswith(bucket_url), F.substring(url, len(bucket_url) + 1, 1 << 30))


def strip_etag(tag: Column) -> Column:
    """Content tag without the double quotes an object store puts around it."""
    return F.btrim(tag, F.lit('"'))


def has_suffix(key: Column, suffix: str, case_sensitive: bool = False) -> Column:
    """Whether an object key ends with ``suffix`` (case-insensitive by default)."""
    if case_sensitive:
        return key.endswith(suffix)
    return F.lower(key).endswith(suffix.lower())


def batch_id(paths: Column, length: int = 8) -> Column:
    """Short name of a batch: leading hex digits of the MD5 of its sorted, comma-joined paths.

    ``paths`` is an ``array<string>``; sorting makes the name independent of listing order.
    """
    return F.substring(F.md5(F.array_join(F.sort_array(paths), ",")), 1, length)


def decode_file_uri(uri: Column) -> Column:
    """A file URI as Spark reports it (``file:/a/call%20logs/x.csv``) back to a plain path.

    Spark percent-encodes spaces but leaves ``+`` alone, while URL decoding would turn
    ``+`` into a space, so ``+`` is protected first.
    """
    decoded = F.try_url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"^file:(//)?", "")


_PATTERN = re.compile(r"([\\*?\[\]{}])")


def literal_path(path: str) -> str:
    """``path`` for one of Spark's readers, which would take ``[ ] { } * ?`` in a name as a pattern."""
    return _PATTERN.sub(r"\\\1", path)
