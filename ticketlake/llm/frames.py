"""Small helpers shared by the operators: added columns, scratch tables, stable folds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlake.operators.skew import estimated_bytes
from ticketlake.session import new_workspace


def fold(doc_id: str | Column, folds: int) -> Column:
    """crc32 of the id's decimal text modulo ``folds``: a split that every run repeats."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % F.lit(folds)


def written(df: DataFrame, purpose: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage: what follows neither recomputes ``df`` nor depends on one executor.
    """
    spark: SparkSession = df.sparkSession
    path = new_workspace(spark, purpose)
    (df if partitions is None else df.coalesce(partitions)).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_to_texts(texts: DataFrame, found: DataFrame, on: str, how: str = "inner", limit: int = 16 << 20) -> DataFrame:
    """Join wide text rows with a written table of findings about some of them.

    While the findings' files have at most ``limit`` bytes they are broadcast, so the texts
    stay where they are; beyond that Spark shuffles both sides.
    """
    return texts.join(F.broadcast(found) if estimated_bytes(found) <= limit else found, on, how)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_bytes(column: str = "text") -> Column:
    """The text's UTF-8 bytes, empty for NULL."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def send_fewer_rows(spark: SparkSession, rows: int = 1000) -> None:
    """Let tasks hand texts to Python ``rows`` at a time, unless the session has its own setting.

    Spark's default of 10,000 suits short rows; that many documents fill the memory that an
    executor has beside its heap, once in the JVM and once in the Python worker.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, str(rows))


def map_batches(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict]],
                schema: str | T.StructType) -> DataFrame:
    """Arrow batches of ``df`` through a function that returns the output columns.

    ``make`` runs once per task, so it can unpack a broadcast model. Every column of the
    result must hold as many values as the others.
    """
    target = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(target)
    send_fewer_rows(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            if batch.num_rows:
                out = step(batch)
                yield pa.RecordBatch.from_arrays(
                    [out[f.name].cast(f.type) if isinstance(out[f.name], (pa.Array, pa.ChunkedArray))
                     else pa.array(out[f.name], f.type) for f in arrow], schema=arrow)
                del batch, out
        pa.default_memory_pool().release_unused()  # the worker lives on and serves other tasks

    return df.mapInArrow(run, target)
