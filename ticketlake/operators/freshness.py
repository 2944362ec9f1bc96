"""Freshness of a loaded table: its newest stamp and whether it loaded recently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.timestamps import minus_interval, ts_literal


def has_recent_load(df: DataFrame, now, within_days: int = 1, table_name: str | None = None,
                    column: str = "load_timestamp") -> DataFrame:
    """One row: the newest stamp, and whether any stamp is at or after ``now`` minus the window.

    A global aggregate with partial results per task. Stamps after ``now`` count as recent;
    an empty table has a NULL newest stamp and is not recent.
    """
    now_col = now if not isinstance(now, str) else ts_literal(now)
    cutoff = minus_interval(now_col, days=within_days)
    out = df.agg(
        F.max(column).alias("latest"),
        F.coalesce(F.bool_or(F.col(column) >= cutoff), F.lit(False)).alias("recent"),
    )
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "latest", "recent")
    return out
