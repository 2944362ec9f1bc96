"""Text helpers: null tokens, header names, e-mail cleaning, id casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that source exports use for a missing value; an empty field is missing too.
NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>")


def null_if_token(c: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the field is empty or exactly one of ``tokens``; otherwise unchanged."""
    return F.when((c == "") | c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def normalize_name(name: str, strip: str = " ") -> str:
    """Header normalization: lower case, with every character of ``strip`` deleted."""
    out = name.lower()
    for ch in strip:
        out = out.replace(ch, "")
    return out


def lower_email(c: Column) -> Column:
    """Staging e-mail: lower-cased only, surrounding spaces kept."""
    return F.lower(c)


def clean_email(c: Column) -> Column:
    """Dimension e-mail: spaces trimmed from both ends, then lower-cased. Not validated."""
    return F.lower(F.trim(c))


def to_id_text(c: Column) -> Column:
    """Ids and labels as text; NULL stays NULL (never the text 'None' or 'nan')."""
    return c.cast("string")
