"""Run reference SQL over a table folder with DuckDB and compare it with a Spark result.

Each reference query is a ``.sql`` file beside the code it describes, written for DuckDB
over the landed tables registered as views under their names. Comparison is a multiset
comparison of rows, so neither side needs an order.
"""

from __future__ import annotations

import datetime as _dt
import glob
import os
from collections import Counter
from importlib import resources

from pyspark.sql import DataFrame


def reference_sql(name: str, package: str = "ticketlake.entrypoints") -> str | None:
    """Text of ``<name>.sql`` in ``package``, or None when there is none."""
    path = resources.files(package) / f"{name}.sql"
    return path.read_text() if path.is_file() else None


def reference_names(package: str = "ticketlake.entrypoints") -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql"))


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def multiset(rows: list[tuple]) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df: DataFrame, sql: str, tables_dir: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows under the same column names; else a report."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    a, b = multiset(s_rows), multiset(d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (f"rows differ: spark {len(s_rows)} vs sql {len(d_rows)}\n"
            f"  only in spark: {only_s}\n  only in sql: {only_d}")
