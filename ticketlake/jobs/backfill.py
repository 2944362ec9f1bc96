"""Backfill the complaint fact by replaying the daily cycle over a span of load days.

The first day is a full build of that day's staged rows; every later day is the strict-mark
merge of that day's rows into the previous day's snapshot. Each day leaves its own fact
snapshot. It stores the rows that the day's merge brought in, and reading it merges them with the
days before, so a replay writes every change once instead of the whole fact every day.

A merge needs from the days before only their greatest stamp, its mark. So the marks of all days are
found first, and one job then works out what every day's merge brings in. The list of days with
their greatest stamps (one row per calendar day) is the only thing collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.plans.marts import fact_changes
from ticketlake.schemas import COMPLAINT
from ticketlake.sources.store import SNAPSHOT_COLUMN, MergeLog, list_children

DAY_COLUMN = "load_date"


def stage_by_day(staged: DataFrame, root: str) -> DataFrame:
    """Write staged complaints partitioned by load date and return the written table."""
    spark = staged.sparkSession
    path = f"{root.rstrip('/')}/staged_by_day"
    staged.withColumn(DAY_COLUMN, F.to_date("load_timestamp")).hint("rebalance", DAY_COLUMN).write.mode("overwrite") \
        .partitionBy(DAY_COLUMN).parquet(path)
    return spark.read.parquet(path)


def replay_daily(spark: SparkSession, staged: DataFrame, root: str) -> MergeLog:
    """Replay the daily cycle over every load date in ``staged``; returns the fact's snapshots.

    Snapshot ``i`` is the fact after the ``i``-th day (0 is the first day's full build).
    Each replay needs a folder of its own: days of an earlier one would mix with it.
    """
    root = root.rstrip("/")
    if list_children(spark, root):
        raise FileExistsError(f"{root} is not empty; replay into a new folder")
    by_day = stage_by_day(staged, root)
    # One row per day: its date and greatest stamp. The fact's high-water mark after a day is
    # the greatest stamp seen so far, since the row carrying it is the newest of its id and
    # is never replaced; so each day's mark is known without scanning the fact again.
    days = by_day.groupBy(DAY_COLUMN).agg(F.max("load_timestamp").alias("newest")).orderBy(DAY_COLUMN).collect()
    facts = MergeLog(spark, f"{root}/fact", COMPLAINT, "complaint_id")
    merges, mark = [], None
    for i, day in enumerate(days):
        if i == 0:
            facts.full.write(by_day.where(F.col(DAY_COLUMN) == F.lit(day[DAY_COLUMN])), 0)
        else:
            merges.append((day[DAY_COLUMN], i, mark))
        if day["newest"] is not None and (mark is None or day["newest"] > mark):
            mark = day["newest"]
    if merges:
        marked = by_day.join(F.broadcast(spark.createDataFrame(
            merges, f"{DAY_COLUMN} date, {SNAPSHOT_COLUMN} int, mark timestamp_ntz")), DAY_COLUMN)
        changes = fact_changes(marked, marked, mark=F.col("mark"), keys=(SNAPSHOT_COLUMN, "complaint_id"))
        facts.write_changes(changes, [number for _, number, _ in merges])
    return facts


def expire_snapshots(facts: MergeLog, keep_days: int = 7) -> DataFrame:
    """Delete the snapshots of a replay whose day lies more than ``keep_days`` before the last one.

    ``facts`` is what ``replay_daily`` returned, so only snapshots of that replay can go. Returns
    (snapshot_date, rows, kept) for each snapshot there was. The last one always stays; a
    second call finds nothing more to delete.
    """
    spark = facts.spark
    by_day = spark.read.parquet(facts.root.removesuffix("/fact") + "/staged_by_day")
    days = [r[0] for r in by_day.select(DAY_COLUMN).distinct().orderBy(DAY_COLUMN).collect()]
    rows = [(days[n], count, days[n] is not None and (days[-1] - days[n]).days <= keep_days) for n, count in facts.row_counts().items()]
    kept = [n for n, row in zip(facts.numbers(), rows, strict=True) if row[2]]
    facts.delete_before(kept[0] if kept else facts.latest_number())
    return spark.createDataFrame(rows, "snapshot_date date, rows bigint, kept boolean")
