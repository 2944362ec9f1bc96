"""File-level change detection against the load ledger.

The lake listing (one row per object: key, size, modification time, tag) and the ledger
(one row per loaded file and raw table) are both file metadata: their size grows with
the number of files, not rows. Every operator here is a join or aggregation over them,
so no file list is ever held on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.paths import batch_id, has_suffix, make_url, strip_etag
from ticketlake.functions.timestamps import truncate_seconds
from ticketlake.layout import LakeLayout


def table_of_key(key, layout: LakeLayout):
    """The raw table whose prefix an object key starts with (case-sensitive), else NULL."""
    expr = None
    for table, prefix in layout.prefixes.items():
        expr = (F.when(key.startswith(prefix), F.lit(table)) if expr is None
                else expr.when(key.startswith(prefix), F.lit(table)))
    return expr


def loadable_files(listing: DataFrame, layout: LakeLayout, suffix: str = ".parquet") -> DataFrame:
    """Parquet objects under each raw table's prefix, at any depth, with normalized identity.

    Keeps the key as listed; the URL is the bucket URL plus the key. The tag loses the
    quotes the store reports; the modification time is cut to whole seconds.
    """
    tagged = listing.withColumn("table_name", table_of_key(F.col("object_key"), layout))
    files = tagged.where(F.col("table_name").isNotNull() & has_suffix(F.col("object_key"), suffix))
    return files.select(
        "table_name",
        "object_key",
        make_url(layout.bucket_url, F.col("object_key")).alias("file_path"),
        F.col("size").cast("bigint").alias("size"),
        truncate_seconds(F.col("last_modified")).alias("last_modified"),
        strip_etag(F.col("etag")).alias("etag"),
    )


def pending_files(loadable: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files a raw table must (re)load: unknown to its ledger rows, or changed in tag or size.

    A ledger row matches on exact ``(table_name, file_path)``. A file whose tag and size
    both equal some matching row is up to date, whatever its modification time. Ledger
    rows of files no longer listed produce nothing.
    """
    known = ledger.select("table_name", "file_path")
    current = ledger.select(
        "table_name", "file_path",
        F.col("file_etag").alias("etag"), F.col("file_size").cast("bigint").alias("size"),
    )
    stale = loadable.join(current, ["table_name", "file_path", "etag", "size"], "left_anti")
    seen = known.withColumn("_seen", F.lit(True)).dropDuplicates(["table_name", "file_path"])
    labelled = stale.join(seen, ["table_name", "file_path"], "left")
    return labelled.select(
        *loadable.columns,
        F.when(F.col("_seen").isNull(), F.lit("new")).otherwise(F.lit("changed")).alias("status"),
    )


def verify_files(wanted: DataFrame, listing: DataFrame, bucket_url: str) -> DataFrame:
    """Check wanted URLs: right scheme and bucket, and the object exists (exact comparison).

    ``wanted`` has a ``file_path`` column. Verdicts are ``ok``, ``bad_url`` and ``missing``.
    """
    urls = wanted.select("file_path").distinct()
    keyed = urls.withColumn(
        "object_key",
        F.when(F.col("file_path").startswith(bucket_url),
               F.substring(F.col("file_path"), len(bucket_url) + 1, 1 << 30)),
    )
    present = listing.select("object_key").withColumn("_listed", F.lit(True))
    checked = keyed.join(present, "object_key", "left")
    verdict = (F.when(F.col("object_key").isNull(), F.lit("bad_url"))
               .when(F.col("_listed"), F.lit("ok"))
               .otherwise(F.lit("missing")))
    return checked.select("file_path", "object_key", verdict.alias("verdict"))


def file_row_counts(feed: DataFrame, table_name: str, source_column: str = "source_file") -> DataFrame:
    """True row count per lake file of one raw table: ``(table_name, object_key, rows)``.

    A grouped count with map-side partial counts; a file holding a third of all rows adds
    one partial row per map task, not a hot reducer.
    """
    return (feed.groupBy(F.col(source_column).alias("object_key"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "object_key", "rows"))


def record_files(ledger: DataFrame, loaded: DataFrame, counts: DataFrame, run_at) -> DataFrame:
    """Ledger upsert on ``(table_name, file_path)`` for the files that loaded.

    ``loaded`` has the loadable-file columns; ``counts`` has ``(table_name, object_key,
    rows)``. A loaded file without rows records 0. All other ledger rows stay unchanged.
    """
    from ticketlake.functions.timestamps import ts_literal

    run_ts = run_at if not isinstance(run_at, str) else ts_literal(run_at)
    new_rows = loaded.join(counts, ["table_name", "object_key"], "left").select(
        "table_name", "file_path",
        F.col("etag").alias("file_etag"),
        F.col("size").alias("file_size"),
        "last_modified",
        run_ts.alias("processed_at"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows_loaded"),
    )
    kept = ledger.join(loaded.select("table_name", "file_path"), ["table_name", "file_path"], "left_anti")
    kept = kept.select(
        "table_name", "file_path", "file_etag", F.col("file_size").cast("bigint").alias("file_size"),
        "last_modified", "processed_at", F.col("rows_loaded").cast("bigint").alias("rows_loaded"),
    )
    return kept.unionByName(new_rows)


def batch_ids(pending: DataFrame) -> DataFrame:
    """Per table with pending files: their count and a short hash of their sorted URLs.

    The hash covers one table's pending file list, so that list is gathered into one
    group: it is one row per pending file (metadata of one load batch), not data rows.
    """
    grouped = pending.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.collect_list("file_path").alias("_paths"),
    )
    return grouped.select("table_name", "files", batch_id(F.col("_paths")).alias("batch_id"))


def feed_readiness(listing: DataFrame, layout: LakeLayout) -> DataFrame:
    """Objects of any type under each required prefix; a prefix is ready when it has one.

    Always one row per table: the prefixes are a fixed five-row frame, so broadcasting it
    is bounded, and the listing is reduced by a grouped count before the join.
    """
    spark = listing.sparkSession
    prefixes = spark.createDataFrame(list(layout.prefixes.items()), "table_name string, prefix string")
    counts = (listing.select(table_of_key(F.col("object_key"), layout).alias("table_name"))
              .where(F.col("table_name").isNotNull())
              .groupBy("table_name").agg(F.count(F.lit(1)).alias("objects")))
    joined = F.broadcast(prefixes).join(counts, "table_name", "left")
    objects = F.coalesce(F.col("objects"), F.lit(0)).cast("bigint")
    return joined.select("table_name", "prefix", objects.alias("objects"), (objects > 0).alias("ready"))


class FeedsNotReady(RuntimeError):
    """Raised when a required lake prefix holds no objects."""


def require_ready(readiness_rows: list) -> None:
    """Fail naming every empty prefix (``readiness_rows`` are the five collected rows)."""
    empty = sorted(r["prefix"] for r in readiness_rows if not r["ready"])
    if empty:
        raise FeedsNotReady("no objects under required prefixes: " + ", ".join(empty))


def load_summary(results: DataFrame) -> DataFrame:
    """Status, files and rows per table plus a total row (table and status NULL).

    ``results`` has ``(table_name, status, files, rows)`` per table. ``rollup`` gives the
    grand total in the same aggregation.
    """
    rolled = results.rollup("table_name", "status").agg(
        F.sum("files").cast("bigint").alias("files"), F.sum("rows").cast("bigint").alias("rows"),
        F.grouping_id().alias("_level"),
    )
    # Keep the per-table detail rows and the grand total; drop the (table, NULL) subtotals.
    return rolled.where(F.col("_level").isin(0, 3)).select("table_name", "status", "files", "rows")


def union_tables(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
