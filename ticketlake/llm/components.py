"""Connected components of a large graph by alternating star steps.

Each round ties every node to the smallest node next to it, first over its larger neighbours,
then over its smaller ones, until every component is a star around its smallest node. A step
is a grouped minimum and a join, so a node with very many edges is combined before the
shuffle and never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import written


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node of an edge to another node; the root is the smallest node."""
    current = written(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                      .where("high != low").distinct(), "component-edges")
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                current.select("low", "low").distinct())
        seen = state
        both = current.union(current.select("low", "high"))
        least = both.groupBy(F.col("high").alias("n")).agg(F.min("low").alias("m")).select("n", F.least("n", "m").alias("m"))
        large = both.where("low > high").join(least, F.col("high") == F.col("n")) \
            .select(F.col("low").alias("high"), F.col("m").alias("low")).distinct()
        smallest = large.groupBy(F.col("high").alias("n")).agg(F.min("low").alias("m"))
        joined = large.join(smallest, F.col("high") == F.col("n")).select(
            F.explode(F.array(F.struct(F.col("low").alias("high"), F.col("m").alias("low")),
                              F.struct(F.col("high"), F.col("m").alias("low")))).alias("e"))
        current = written(joined.select("e.high", "e.low").where("high != low").distinct(), "component-edges")
