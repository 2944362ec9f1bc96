"""Publishing the marts: dimensions and the fact, both kept as snapshots.

Every publication writes the next snapshot of its table, so the previous one stays current
until the new one is complete. A merge reads the newest fact snapshot; the rows it brings in
are written once, since both the replaced rows and the new ones are found from them. The fact
lies in buckets by complaint id, so a small merge leaves most of it where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators.merge import upsert
from ticketlake.plans import marts
from ticketlake.schemas import COMPLAINT
from ticketlake.sources.store import BucketedTable, SnapshotTable


class MartStore:
    """Published dimensions and fact snapshots under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.facts = BucketedTable(spark, f"{self.root}/fact_complaints", COMPLAINT, "complaint_id")
        self.changes = SnapshotTable(spark, f"{self.root}/fact_changes", COMPLAINT)
        self._dimensions: dict[str, SnapshotTable] = {}

    def publish_dimension(self, name: str, df: DataFrame) -> DataFrame:
        """Write dimension ``name`` in full as its next snapshot and return it as written."""
        table = self._dimensions.setdefault(name, SnapshotTable(self.spark, f"{self.root}/{name}", df.schema))
        table.schema = df.schema
        return table.read(table.write(df))

    def delete_older(self, *dimensions: str) -> None:
        """Delete all but the newest snapshots of the fact and of ``dimensions``, and all noted
        changes, as far as this object wrote them."""
        self.facts.delete_older()
        for table, numbers in [(self.changes, self.changes.numbers()),
                               *((t, t.numbers()[:-1]) for t in map(self._dimensions.get, dimensions))]:
            for number in numbers:
                if table.made(number):
                    table.delete(number)

    def write_fact(self, df: DataFrame) -> DataFrame:
        """Write a full fact build as the next snapshot and return it as written."""
        return self.facts.read(self.facts.write(df))

    def gate_complaints(self, marked: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Write complaints with their ``broken_rules`` in one pass; returns the clean rows and
        the quarantined ones, each read from its own partition."""
        path = f"{self.root}/gated_complaints"
        marked.withColumn("quarantined", F.size("broken_rules") > 0).write.mode("overwrite") \
            .partitionBy("quarantined").parquet(path)
        stored = self.spark.read.schema(f"{marked._jdf.schema().toDDL()}, quarantined boolean").parquet(path)
        return (stored.where(~F.col("quarantined")).drop("quarantined", "broken_rules"),
                stored.where(F.col("quarantined")).drop("quarantined"))

    def merge_fact(self, staged: DataFrame, use_mark: bool = True, target: DataFrame | None = None) -> DataFrame:
        """Merge staged rows into the fact and write the result as a new snapshot (returned).

        The target is ``target`` when given (a fact kept elsewhere), else the newest snapshot;
        with neither, the target is empty and every staged row enters. Merging into the newest
        snapshot takes the mark from its manifest and rewrites only the buckets that change.
        """
        if target is not None:
            changes = self.changes.read(self.changes.write(marts.fact_changes(target, staged, use_mark=use_mark)))
            return self.write_fact(upsert(target, changes, ["complaint_id"]))
        newest = self.facts.newest() if use_mark else None
        mark = F.lit(None).cast("timestamp_ntz") if newest is None else F.lit(newest).cast("timestamp_ntz")
        changes = self.changes.read(self.changes.write(marts.fact_changes(staged, staged, use_mark=use_mark, mark=mark)))
        return self.facts.read(self.facts.merge(changes))
