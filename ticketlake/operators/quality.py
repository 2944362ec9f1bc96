"""Declarative data-quality rules.

A rule passes when it finds nothing. The four rule kinds each have a function that
returns the offending rows, and ``run_checks`` evaluates a whole rule set into one table
of ``(model, column_name, rule, failures, passed)``. It reads every model once, whatever the
number of rules: each row yields the values that its rules need to see, and one grouped count
per rule and value answers all of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.skew import skew_safe_join

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"


@dataclass(frozen=True)
class Rule:
    model: str
    column: str
    kind: str
    values: tuple[str, ...] = ()
    parent: str | None = None
    field: str | None = None


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL (empty strings and texts like 'None' are values)."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value occurring more than once, with its count ``n``."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > 1)


def _outside(column: str, values: Sequence[str]) -> Column:
    c = F.col(column)
    return c.isNotNull() & ~c.isin(*values)


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """One row per non-NULL value not exactly in ``values``, with its count ``n``."""
    return df.where(_outside(column, values)).groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key equals no parent key (exact comparison).

    The anti join broadcasts the parent keys when their estimated size allows; beyond that,
    child rows of hot keys are salted so no single task receives a key's whole share.
    """
    keys = parent.select(F.col(field).alias(column))
    return skew_safe_join(child.where(F.col(column).isNotNull()), keys, column, "left_anti")


def _findings(df: DataFrame, own: list[tuple[int, Rule]], children: list[tuple[int, Rule]]) -> DataFrame:
    """(rule, value, rows, known): what the rows of one model tell each rule.

    ``own`` are the rules on this model, ``children`` the relationship rules that look their
    values up in it. A row without fault gives nothing to its not-null and accepted-values rules.
    """
    def item(number: int, column: str, when: Column, rows: int, known: bool) -> Column:
        return F.when(when, F.struct(F.lit(number).alias("rule"), F.col(column).cast("string").alias("value"),
                                     F.lit(rows).cast("bigint").alias("rows"), F.lit(known).alias("known")))

    items = []
    for number, rule in own:
        seen = {NOT_NULL: F.col(rule.column).isNull(), ACCEPTED_VALUES: _outside(rule.column, rule.values)}
        items.append(item(number, rule.column, seen.get(rule.kind, F.col(rule.column).isNotNull()), 1, False))
    items += [item(number, rule.field, F.col(rule.field).isNotNull(), 0, True) for number, rule in children]
    return df.select(F.inline(F.array_compact(F.array(*items))))


def run_checks(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Evaluate every rule; one result row per rule, in no particular order.

    Values are compared by their text. Parents meet their children's keys in the same grouped
    count, so there is no join, and a key that many rows share is combined before the shuffle.
    """
    unknown = {r.kind for r in rules} - {NOT_NULL, UNIQUE, ACCEPTED_VALUES, RELATIONSHIPS}
    if unknown:
        raise ValueError(f"unknown rule kinds {sorted(unknown)}")
    numbered = list(enumerate(rules))
    read = dict.fromkeys([r.model for r in rules] + [r.parent for r in rules if r.kind == RELATIONSHIPS])
    found = reduce(DataFrame.unionAll, [
        _findings(models[m], [(i, r) for i, r in numbered if r.model == m],
                  [(i, r) for i, r in numbered if r.kind == RELATIONSHIPS and r.parent == m]) for m in read])
    values = found.groupBy("rule", "value").agg(F.sum("rows").alias("rows"), F.max("known").alias("known"))
    measures = {
        NOT_NULL: F.sum("rows"),
        UNIQUE: F.count_if(F.col("rows") > 1),
        ACCEPTED_VALUES: F.count(F.lit(1)),
        RELATIONSHIPS: F.sum(F.when(F.col("known"), 0).otherwise(F.col("rows"))),
    }
    counts = values.groupBy("rule").agg(F.struct(*[m.alias(kind) for kind, m in measures.items()]).alias("n"))
    by_rule = counts.agg(F.map_from_entries(F.collect_list(F.struct("rule", "n"))).alias("n"))  # one entry per rule
    results = by_rule.select(F.inline(F.array(*[F.struct(
        F.lit(r.model).alias("model"), F.lit(r.column).alias("column_name"), F.lit(r.kind).alias("rule"),
        F.coalesce(F.col("n")[F.lit(i)][r.kind], F.lit(0)).cast("bigint").alias("failures")) for i, r in numbered])))
    return results.withColumn("passed", F.col("failures") == 0)
