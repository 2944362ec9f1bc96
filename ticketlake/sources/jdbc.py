"""Every table of one database schema, read through JDBC.

The schema's tables are found in the database catalog (``information_schema.tables``), and
each is read in full. A table with a numeric row-index column is read in parallel slices
of that column; others are read by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_tables(spark: SparkSession, url: str, schema: str, properties: dict[str, str] | None = None) -> list[str]:
    """Names of the base tables of ``schema`` (a catalog query; one row per table)."""
    query = ("SELECT table_name FROM information_schema.tables "
             f"WHERE table_schema = '{schema}' AND table_type = 'BASE TABLE'")
    found = spark.read.jdbc(url, f"({query}) AS t", properties=properties or {})
    return [r[0] for r in found.collect()]


def read_table(spark: SparkSession, url: str, schema: str, table: str,
               properties: dict[str, str] | None = None, index_column: str | None = None,
               num_partitions: int = 8) -> DataFrame:
    """One table in full, sliced on ``index_column`` when given; adds ``_source_table``."""
    props = properties or {}
    name = f"{schema}.{table}"
    if index_column:
        bounds = spark.read.jdbc(url, f"(SELECT min({index_column}) lo, max({index_column}) hi FROM {name}) AS b",
                                 properties=props).first()
        if bounds["lo"] is not None:
            df = spark.read.jdbc(url, name, column=index_column, lowerBound=int(bounds["lo"]),
                                 upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                                 properties=props)
            return df.withColumn("_source_table", F.lit(table))
    return spark.read.jdbc(url, name, properties=props).withColumn("_source_table", F.lit(table))


def read_schema_tables(spark: SparkSession, url: str, schema: str, skip: set[str] | None = None,
                       properties: dict[str, str] | None = None,
                       index_column: str | None = None) -> DataFrame | None:
    """All tables of ``schema`` not in ``skip``, unioned by name (lower-cased column names)."""
    frames = []
    for table in list_tables(spark, url, schema, properties):
        if skip and table in skip:
            continue
        df = read_table(spark, url, schema, table, properties, index_column)
        frames.append(df.toDF(*[c.lower() for c in df.columns]))
    if not frames:
        return None
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
