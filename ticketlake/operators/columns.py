"""Projections that shape landed rows: name normalization, conforming, stamping, staging.

Each function is one ``select``/``where`` that Catalyst folds into the scan's projection.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketlake.functions.text import normalize_name
from ticketlake.functions.timestamps import ts_literal


def normalize_columns(df: DataFrame, strip: str = " ") -> DataFrame:
    """Lower-case every column name and delete the characters in ``strip``.

    Raises when two columns normalize to the same name, instead of silently keeping one.
    """
    names = [normalize_name(c, strip) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both normalize to {new!r}")
        seen[new] = original
    return df.toDF(*names)


def conform(df: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None,
            keep: tuple[str, ...] = ()) -> DataFrame:
    """Bind columns by name to ``schema``: rename, drop extras, add missing ones as NULL, reorder.

    Present columns are cast to the schema's type (a no-op when they already match).
    ``keep`` lists extra columns to carry after the schema's columns.
    """
    renames = dict(renames or {})
    present = {renames.get(c, c): c for c in df.columns}
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(f"`{present[field.name]}`").cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    cols.extend(F.col(k) for k in keep)
    return df.select(*cols)


def stamp(df: DataFrame, now, column: str = "load_timestamp") -> DataFrame:
    """Add the extraction stamp: one ``timestamp_ntz`` value for the whole run."""
    value = now if isinstance(now, Column) else ts_literal(now)
    return df.withColumn(column, value)


def project(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select and rename: output name -> source column name or expression."""
    return df.select(*[
        (F.col(src) if isinstance(src, str) else src).alias(out) for out, src in mapping.items()
    ])


def tag(column: str, value: str) -> Column:
    """A constant label column, such as the complaint channel."""
    return F.lit(value).alias(column)


def require_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose business key is NULL; empty strings are values and pass."""
    return df.where(F.col(key).isNotNull())
