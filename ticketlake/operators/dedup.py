"""Latest row per key, and the older column-wise maximum per key.

``latest_per_key`` is an aggregation, not a window: each key keeps the maximum of one
struct whose leading fields are the ordering columns and whose remaining fields are the
rest of the row. Spark compares structs field by field with NULL lowest, so the maximum is
the newest row with a total, partition-independent tie-break, and exact repeats collapse.
As an aggregate it combines map-side before the shuffle, so a key holding a third of all
rows is reduced to one row per map task instead of being shipped and sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WINNER = "__winner"


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   tiebreak: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: greatest ``order_by``, then greatest ``tiebreak``, NULLs lowest.

    ``tiebreak`` defaults to the remaining columns in their table order. Columns not named in
    either list still take part in the comparison after them, so the result never depends on
    row order or partitioning.
    """
    keys = list(keys)
    ranked = [c for c in list(order_by) + list(tiebreak or []) if c not in keys]
    ranked = list(dict.fromkeys(ranked))
    rest = [c for c in df.columns if c not in keys and c not in ranked]
    fields = [F.col(c).alias(f"f{i}") for i, c in enumerate(ranked + rest)]
    names = ranked + rest
    winner = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias(_WINNER))
    out = winner.select(*keys, *[F.col(f"{_WINNER}.f{i}").alias(c) for i, c in enumerate(names)])
    return out.select(*df.columns)


def max_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, each other column's maximum taken on its own (NULLs ignored).

    The result can combine values that never appeared in one input row.
    """
    keys = list(keys)
    aggs = [F.max(c).alias(c) for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)
