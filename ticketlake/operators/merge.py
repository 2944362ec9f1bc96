"""Incremental maintenance: union of channels, high-water mark, keyed upsert."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables with the same columns, bound by name; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def high_water_mark(df: DataFrame, column: str = "load_timestamp") -> Column:
    """The table's greatest stamp, as an uncorrelated scalar subquery.

    Spark evaluates it once, as a global aggregate with partial maxima per task, and can
    push the comparison into the scan of the table being filtered.
    """
    return df.select(F.max(column)).scalar()


def newer_than(df: DataFrame, mark: Column, column: str = "load_timestamp") -> DataFrame:
    """Rows strictly above the mark. A NULL mark (empty or unstamped target) passes everything."""
    return df.where(mark.isNull() | (F.col(column) > mark))


def upsert(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace every target row whose key occurs in ``delta``, and add the rest of ``delta``.

    Unmatched target rows (and their repeats) stay; nothing is deleted otherwise. Keys
    compare exactly. The anti join ships only the delta's keys; AQE broadcasts them when
    their measured size allows and splits skewed partitions otherwise.
    """
    keys = list(keys)
    # An anti join keeps a target row when no delta row matches; repeated delta keys
    # change nothing, so they need no de-duplicating shuffle.
    kept = target.join(delta.select(*keys), keys, "left_anti")
    return kept.unionByName(delta.select(*target.columns))
