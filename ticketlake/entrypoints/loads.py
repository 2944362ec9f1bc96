"""Load runs over a folder of landed tables, each in a fresh warehouse folder.

The landed feed tables serve as the lake's content and the landed ledger as the ledger an
earlier loader left behind. Each run writes its raw tables and ledger snapshots under a new
folder below the session's checkpoint root and returns what that run reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.jobs import load as loadjob
from ticketlake.layout import LakeLayout
from ticketlake.session import new_workspace
from ticketlake.sources.lake import LandedFeeds
from ticketlake.sources.tables import TableSet

DEFAULT_RUN_AT = "2026-01-01 06:00:00"


def _warehouse(spark: SparkSession, tables: TableSet, purpose: str, layout: LakeLayout) -> loadjob.Warehouse:
    wh = loadjob.Warehouse(spark, new_workspace(spark, purpose), layout)
    wh.start_ledger(tables.ledger())
    return wh


def load_feed_incremental(spark: SparkSession, tables_dir: str, table_name: str = "call_logs",
                          run_at: str = DEFAULT_RUN_AT, layout: LakeLayout = LakeLayout()) -> DataFrame:
    """Load one raw table's new and changed files; returns the rows appended."""
    tables = TableSet(spark, tables_dir)
    wh = _warehouse(spark, tables, f"load-{table_name}", layout)
    result = loadjob.load_table(wh, table_name, LandedFeeds(tables), tables.listing(), run_at)
    if result.versions is None:
        return wh.spark.createDataFrame([], loadjob.raw_schema(table_name))
    return wh.rows_of_versions(table_name, result.versions)


def load_all_feeds(spark: SparkSession, tables_dir: str, run_at: str = DEFAULT_RUN_AT,
                   layout: LakeLayout = LakeLayout()) -> DataFrame:
    """Readiness check, load all five raw tables, and summarize per table with a total."""
    tables = TableSet(spark, tables_dir)
    wh = _warehouse(spark, tables, "load-all", layout)
    summary, _ = loadjob.load_all(wh, LandedFeeds(tables), tables.listing(), run_at)
    return summary


def rerun_no_new_files(spark: SparkSession, tables_dir: str, run_at: str = DEFAULT_RUN_AT,
                       layout: LakeLayout = LakeLayout()) -> DataFrame:
    """Load everything, then run again with the same listing; returns the second summary."""
    tables = TableSet(spark, tables_dir)
    wh = _warehouse(spark, tables, "rerun", layout)
    lake = LandedFeeds(tables)
    loadjob.load_all(wh, lake, tables.listing(), run_at)
    second, _ = loadjob.load_all(wh, lake, tables.listing(), run_at)
    return second


def restart_after_crash(spark: SparkSession, tables_dir: str, run_at: str = DEFAULT_RUN_AT,
                        layout: LakeLayout = LakeLayout()) -> DataFrame:
    """A call-log load stops after its raw write, then reruns; returns rows per file in raw.

    The raw table starts with the files the ledger records, rebuilt under their recorded
    tags. The rerun rewrites the partitions of the interrupted attempt, so every file's rows
    appear once, except changed files, whose earlier version stays next to the new one.
    """
    tables = TableSet(spark, tables_dir)
    wh = _warehouse(spark, tables, "restart", layout)
    lake = LandedFeeds(tables)
    loadjob.load_recorded(wh, "call_logs", lake)
    try:
        loadjob.load_table(wh, "call_logs", lake, tables.listing(), run_at, stop_before_ledger=True)
    except loadjob.LoadInterrupted:
        pass
    loadjob.load_table(wh, "call_logs", lake, tables.listing(), run_at)
    return (wh.table("call_logs").groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows")))


def load_prefix_untracked(spark: SparkSession, tables_dir: str,
                          layout: LakeLayout = LakeLayout()) -> DataFrame:
    """Append every Parquet file under the call-log prefix, untracked; returns the appended rows."""
    tables = TableSet(spark, tables_dir)
    wh = loadjob.Warehouse(spark, new_workspace(spark, "load-prefix"), layout)
    return loadjob.load_prefix(wh, "call_logs", LandedFeeds(tables), tables.listing())
