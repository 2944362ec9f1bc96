"""Joins that stay balanced when one key holds a large share of the rows.

A key is *hot* when it holds at least ``fraction`` of the large side's rows, so there are at
most ``1 / fraction`` hot keys. Rows of a hot key are spread over ``buckets`` salt values,
a hash of the row itself (so a retried task computes the same salt), and the lookup row of
each hot key is copied once per salt value: that copy grows the small side by at most
``buckets / fraction`` rows, a bound independent of the data size. Rows with a NULL key never
match; they are spread the same way instead of all hashing to one partition.

A lookup side whose estimated size is within the broadcast threshold is broadcast instead,
with no salting and no counting pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_FRACTION = 0.01
DEFAULT_BUCKETS = 16
_SALT = "__salt"


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan (from file sizes; not shrunk by filters or
    aggregations without statistics, so an upper bound for the plans used here)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the plan's estimated size is within the session's broadcast threshold."""
    threshold = int(df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold())
    return threshold > 0 and estimated_bytes(df) <= threshold


def hot_keys(df: DataFrame, key: str, fraction: float = DEFAULT_FRACTION) -> list:
    """Keys holding at least ``fraction`` of the rows (at most ``1 / fraction`` of them).

    One grouped count with partial counts per task, compared with the total as a scalar
    subquery; only the hot keys reach the driver.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return [r[0] for r in counts.where(F.col("n") >= total * F.lit(fraction)).select(key).collect()]


def skew_safe_join(big: DataFrame, small: DataFrame, key: str, how: str = "left",
                   fraction: float = DEFAULT_FRACTION, buckets: int = DEFAULT_BUCKETS,
                   hot: list | None = None) -> DataFrame:
    """``big`` joined to ``small`` on ``key`` (``left``, ``left_anti`` or ``left_semi``),
    with hot and NULL keys salted over ``buckets``.

    For a left join ``small`` has at most one row per key and the output is ``big``'s
    columns followed by ``small``'s others (row count equal to ``big``'s); anti and semi
    joins return ``big``'s columns. When ``small`` is estimated within the broadcast
    threshold it is broadcast instead: the large side is then not shuffled at all, so its
    skew does not matter and no hot keys need finding.
    """
    extra = [c for c in small.columns if c != key] if how == "left" else []
    if fits_broadcast(small):
        return big.join(F.broadcast(small), key, how).select(*big.columns, *extra)
    hot = hot_keys(big, key, fraction) if hot is None else hot
    k = F.col(key)
    spread = k.isNull() | (k.isin(*hot) if hot else F.lit(False))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salted_big = big.withColumn(_SALT, F.when(spread, F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)))
    copies = F.when(k.isin(*hot) if hot else F.lit(False), F.sequence(F.lit(0), F.lit(buckets - 1))) \
        .otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn(_SALT, F.explode(copies))
    joined = salted_big.join(salted_small, [key, _SALT], how)
    return joined.select(*big.columns, *extra)


def skew_safe_left_join(big: DataFrame, small: DataFrame, key: str, fraction: float = DEFAULT_FRACTION,
                        buckets: int = DEFAULT_BUCKETS, hot: list | None = None) -> DataFrame:
    """``big LEFT JOIN small USING (key)``; see ``skew_safe_join``."""
    return skew_safe_join(big, small, key, "left", fraction, buckets, hot)
