"""Column profiles: how complete a table is, how varied, and which range its values span."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType


def profile(df: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """One row per column of ``df``: rows, nulls, blanks, distinct_values, least, greatest.

    One pass over the table, reduced to a row per task before the shuffle. Distinct values are
    estimated by sketches of ``2 ** sketch_bits`` registers (14: a standard error of 0.8 %), since
    exact counts would shuffle every value of every column; all else is exact. Blanks are texts of spaces only,
    the empty text included. Times are written with six digits after the second.
    """
    columns = []
    for field in df.schema:
        value = F.col(f"`{field.name}`")
        text = isinstance(field.dataType, StringType)
        hashed = F.when(value.isNotNull(), F.xxhash64(value))  # sketches skip NULL, and would skip empty text
        least, greatest = F.min(value), F.max(value)
        if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            least, greatest = (F.date_format(v, "yyyy-MM-dd HH:mm:ss.SSSSSS") for v in (least, greatest))
        elif isinstance(field.dataType, DateType):
            least, greatest = (F.date_format(v, "yyyy-MM-dd") for v in (least, greatest))
        columns.append(F.struct(
            F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("rows"),
            F.count_if(value.isNull()).alias("nulls"),
            (F.count_if(F.trim(value) == "") if text else F.lit(0).cast("bigint")).alias("blanks"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, sketch_bits)).alias("distinct_values"),
            least.cast("string").alias("least"), greatest.cast("string").alias("greatest")))
    return df.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))
