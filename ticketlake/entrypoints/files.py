"""File tracking, freshness and fact-merge runs over a folder of landed tables.

The lake listing and the ledger say which files each raw table has loaded; the feed
tables hold the rows of every file. File-tracking runs return lazy DataFrames; the fact
merges read the existing fact and write the merged fact as a new snapshot in a fresh mart
folder, returning that snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.jobs.marts import MartStore
from ticketlake.layout import COMPLAINT_TABLES, LakeLayout
from ticketlake.operators import files as fileops
from ticketlake.operators.freshness import has_recent_load
from ticketlake.operators.merge import high_water_mark, union_all
from ticketlake.plans import tracking
from ticketlake.session import new_workspace
from ticketlake.sources.tables import TableSet

DEFAULT_RUN_AT = "2026-01-01 06:00:00"
DEFAULT_NOW = "2026-01-01 00:00:00"


def loadable_files(spark: SparkSession, tables_dir: str, layout: LakeLayout = LakeLayout()) -> DataFrame:
    """Parquet objects each raw table loads, with normalized tags and times."""
    return fileops.loadable_files(TableSet(spark, tables_dir).listing(), layout)


def pending_files(spark: SparkSession, tables_dir: str, layout: LakeLayout = LakeLayout()) -> DataFrame:
    """Loadable files that are new to the ledger or changed in tag or size."""
    t = TableSet(spark, tables_dir)
    return tracking.pending_for(t.listing(), t.ledger(), layout)


def verify_files(spark: SparkSession, tables_dir: str, layout: LakeLayout = LakeLayout()) -> DataFrame:
    """Verdict for every URL the ledger records, as a re-load of all of them would need."""
    t = TableSet(spark, tables_dir)
    return fileops.verify_files(t.ledger(), t.listing(), layout.bucket_url)


def pending_row_counts(t: TableSet, pending: DataFrame, layout: LakeLayout) -> DataFrame:
    """True row counts of the pending files: feed rows are semi-joined to them first, so
    only the rows being loaded are counted."""
    return union_all(*(
        fileops.file_row_counts(tracking.rows_of_files(t.raw(name), pending.where(F.col("table_name") == name)),
                                name)
        for name in layout.table_names
    ))


def record_loaded_files(spark: SparkSession, tables_dir: str, run_at: str = DEFAULT_RUN_AT,
                        layout: LakeLayout = LakeLayout()) -> DataFrame:
    """The ledger after loading every pending file, with true per-file row counts.

    Runs the load itself in a fresh warehouse (raw rows first, the ledger snapshot last) and
    returns the ledger it wrote. ``expected_ledger`` computes the same table without writing.
    """
    from ticketlake.jobs.load import Warehouse, load_tables
    from ticketlake.sources.lake import LandedFeeds

    t = TableSet(spark, tables_dir)
    wh = Warehouse(spark, new_workspace(spark, "record"), layout)
    wh.start_ledger(t.ledger())
    load_tables(wh, layout.table_names, LandedFeeds(t), t.listing(), run_at)
    return wh.ledger.read()


def expected_ledger(spark: SparkSession, tables_dir: str, run_at: str = DEFAULT_RUN_AT,
                    layout: LakeLayout = LakeLayout()) -> DataFrame:
    """The ledger a load of every pending file would leave, computed without loading."""
    t = TableSet(spark, tables_dir)
    pending = tracking.pending_for(t.listing(), t.ledger(), layout)
    return fileops.record_files(t.ledger(), pending, pending_row_counts(t, pending, layout), run_at)


def batch_ids(spark: SparkSession, tables_dir: str, layout: LakeLayout = LakeLayout()) -> DataFrame:
    """Per table with pending files, its load batch name."""
    return fileops.batch_ids(pending_files(spark, tables_dir, layout))


def feed_readiness(spark: SparkSession, tables_dir: str, layout: LakeLayout = LakeLayout()) -> DataFrame:
    """Objects under each required prefix; raises naming the empty prefixes.

    The five result rows are computed once, checked, and returned as a small frame.
    """
    rows = fileops.feed_readiness(TableSet(spark, tables_dir).listing(), layout).collect()
    result = spark.createDataFrame(rows, "table_name string, prefix string, objects bigint, ready boolean")
    fileops.require_ready(rows)
    return result


def recent_load_check(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW,
                      layout: LakeLayout = LakeLayout()) -> DataFrame:
    """Per raw table, its newest stamp and whether it loaded within a day before ``now``."""
    t = TableSet(spark, tables_dir)
    return union_all(*(has_recent_load(t.raw(name), now, 1, name) for name in layout.table_names))


def _existing_fact(t: TableSet, layout: LakeLayout) -> DataFrame:
    ledger = t.ledger()
    return tracking.staged_fact({
        name: tracking.loaded_rows(t.raw(name), ledger, name, layout) for name in COMPLAINT_TABLES
    })


def fact_complaints_merge(spark: SparkSession, tables_dir: str,
                          layout: LakeLayout = LakeLayout()) -> DataFrame:
    """Incremental fact run with the strict high-water mark.

    The existing fact is the full build over rows of files the ledger records; staged rows
    of all files stamped above its mark are reduced to the newest per id and upserted.
    """
    t = TableSet(spark, tables_dir)
    store = MartStore(spark, new_workspace(spark, "fact-merge"))
    staged = tracking.staged_fact({name: t.raw(name) for name in COMPLAINT_TABLES})
    return store.merge_fact(staged, use_mark=True, target=_existing_fact(t, layout))


def fact_complaints_merge_unmarked(spark: SparkSession, tables_dir: str,
                                   layout: LakeLayout = LakeLayout()) -> DataFrame:
    """Incremental fact run over the rows of every pending file, whatever their stamps."""
    t = TableSet(spark, tables_dir)
    store = MartStore(spark, new_workspace(spark, "fact-merge-unmarked"))
    pending = tracking.pending_for(t.listing(), t.ledger(), layout)
    delta = tracking.staged_fact({
        name: tracking.rows_of_files(t.raw(name), pending.where(F.col("table_name") == name))
        for name in COMPLAINT_TABLES
    })
    return store.merge_fact(delta, use_mark=False, target=_existing_fact(t, layout))


def late_files_below_mark(spark: SparkSession, tables_dir: str,
                          layout: LakeLayout = LakeLayout()) -> DataFrame:
    """Pending complaint files a strict-mark merge would skip: stamped at or below the mark."""
    t = TableSet(spark, tables_dir)
    mark = high_water_mark(_existing_fact(t, layout))
    pending = tracking.pending_for(t.listing(), t.ledger(), layout)
    pending = pending.where(F.col("table_name").isin(*COMPLAINT_TABLES)).select("table_name", "object_key")
    stamps = tracking.file_stamps({name: t.raw(name) for name in COMPLAINT_TABLES})
    late = pending.join(stamps, ["table_name", "object_key"], "inner")
    return late.where(F.col("load_timestamp") <= mark).select(
        "table_name", "object_key", "load_timestamp", "staged_rows")
