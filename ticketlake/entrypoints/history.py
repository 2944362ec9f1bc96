"""Replays over the whole span of landed complaint rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.jobs.backfill import expire_snapshots, replay_daily
from ticketlake.layout import COMPLAINT_TABLES
from ticketlake.plans.tracking import staged_fact
from ticketlake.session import new_workspace
from ticketlake.sources.store import MergeLog
from ticketlake.sources.tables import TableSet


def daily_replay_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the fact by replaying one daily merge per load date; returns the last snapshot."""
    return _replayed(spark, tables_dir).read()


def _replayed(spark: SparkSession, tables_dir: str) -> MergeLog:
    t = TableSet(spark, tables_dir)
    staged = staged_fact({name: t.raw(name) for name in COMPLAINT_TABLES})
    return replay_daily(spark, staged, new_workspace(spark, "backfill"))


def expire_fact_snapshots(spark: SparkSession, tables_dir: str, keep_days: int = 7) -> DataFrame:
    """Replay the span day by day, then keep the snapshots of the last ``keep_days`` days only."""
    return expire_snapshots(_replayed(spark, tables_dir), keep_days)
