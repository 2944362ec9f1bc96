"""Read the landed tables: the five feed tables, the lake listing and the load ledger.

A feed table holds every row of every lake file ever written for one raw table, with the
file's object key in ``source_file`` and its extraction stamp in ``load_timestamp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.layout import FEED_TABLES


class TableSet:
    """Lazy access to the Parquet tables of one folder, one ``<name>.parquet`` per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def feed(self, table_name: str) -> DataFrame:
        """Feed rows of one raw table (``customers``, ``agents``, ``call_logs``, ...)."""
        return self.read(FEED_TABLES[table_name])

    def raw(self, table_name: str) -> DataFrame:
        """The feed read as the raw table: every landed row, lineage column kept."""
        df = self.feed(table_name)
        if table_name == "webforms":
            df = df.drop("column1")
        return df

    def listing(self) -> DataFrame:
        return self.read("lake_listing")

    def ledger(self) -> DataFrame:
        return self.read("load_ledger")
