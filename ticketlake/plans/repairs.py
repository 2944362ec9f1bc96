"""Complaints that break rules or carry damaged ids: found, explained and repaired."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.skew import skew_safe_left_join
from ticketlake.plans.rules import ACCEPTED_STATUSES

# Texts that earlier extracts wrote for a missing agent.
MISSING_AGENTS = ("None", "nan")


def with_broken_rules(complaints: DataFrame, customers: DataFrame) -> DataFrame:
    """Every complaint with ``broken_rules``, the names of the rules it breaks, ascending."""
    joined = skew_safe_left_join(complaints, customers.select("customer_id", F.lit(True).alias("_known")), "customer_id")
    call = F.col("channel") == "call"
    broken = {
        "agent_id not_null": call & F.col("agent_id").isNull(),
        "complaint_id not_null": F.col("complaint_id").isNull(),
        "customer_id not_null": F.col("customer_id").isNull(),
        "customer_id relationships": F.col("customer_id").isNotNull() & F.col("_known").isNull(),
        "resolution_status accepted_values": call & ~F.col("resolution_status").isin(*ACCEPTED_STATUSES),
    }
    names = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in broken.items()]))
    return joined.select(*complaints.columns, names.alias("broken_rules"))


def relink(fact: DataFrame, customers: DataFrame, agents: DataFrame,
           stored: Callable[[str, DataFrame], DataFrame] = lambda name, repairs: repairs) -> DataFrame:
    """The fact with damaged customer and agent ids replaced by the ids they stand for.

    Repairs are worked out once per distinct unknown id and then joined to the rows. ``stored`` may
    write them (``customer_repairs``, ``agent_repairs``) and return them as written: their size is
    then known, and a few repairs reach the fact without a shuffle of it.
    """
    plain = F.lower(F.trim("customer_id"))
    one_meaning = customers.groupBy(plain.alias("plain")).agg(
        F.min("customer_id").alias("_customer"), F.count(F.lit(1)).alias("ids")).where("ids = 1").drop("ids")
    unknown = fact.select("customer_id").distinct().join(customers, "customer_id", "left_anti")
    customer_repairs = unknown.join(one_meaning, plain == F.col("plain")).select("customer_id", "_customer")

    unknown = fact.select("agent_id").distinct().join(agents, "agent_id", "left_anti")
    cut = unknown.where(F.col("agent_id").endswith(".0")).withColumn("_agent", F.expr("left(agent_id, length(agent_id) - 2)"))
    known = agents.select(F.col("agent_id").alias("_agent"))
    missing = unknown.where(F.col("agent_id").isin(*MISSING_AGENTS)).withColumn("_agent", F.lit(None).cast("string"))
    agent_repairs = cut.join(known, "_agent", "left_semi").select("agent_id", "_agent").unionByName(missing) \
        .withColumn("_repaired", F.lit(True))

    joined = skew_safe_left_join(skew_safe_left_join(fact, stored("customer_repairs", customer_repairs), "customer_id"),
                                 stored("agent_repairs", agent_repairs), "agent_id")
    return joined.withColumn("customer_id", F.coalesce("_customer", "customer_id")) \
        .withColumn("agent_id", F.when(F.col("_repaired"), F.col("_agent")).otherwise(F.col("agent_id"))) \
        .select(*fact.columns)


# Complaint columns that people type, with the spellings that are right whether or not they occur.
LABEL_COLUMNS = {"complaint_category": (), "resolution_status": ACCEPTED_STATUSES}


def _plain(label: Column) -> Column:
    return F.lower(F.translate(label, " -", ""))


def label_spellings(fact: DataFrame) -> DataFrame:
    """(column_name, spelling, standard, rows) for every spelling that is to be replaced.

    Spellings that differ only in case, spaces and hyphens belong together. Their standard is
    the right spelling, if one is set for the column, else the one that most rows use (of equals
    the least). Rows are counted once for all columns.
    """
    labels = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in LABEL_COLUMNS])
    counts = fact.select(F.inline(labels)).where("spelling is not null") \
        .groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("rows")).withColumn("plain", _plain(F.col("spelling")))
    usual = counts.groupBy("column_name", "plain").agg(F.min(F.struct(-F.col("rows"), "spelling"))["spelling"].alias("usual"))
    right = F.coalesce(*[F.when((F.col("column_name") == column) & (F.col("plain") == _plain(F.lit(s))), F.lit(s))
                         for column, known in LABEL_COLUMNS.items() for s in known], F.col("usual"))
    standards = usual.select("column_name", "plain", right.alias("standard"))
    return counts.join(standards, ["column_name", "plain"]).where("spelling != standard") \
        .select("column_name", "spelling", "standard", "rows")


def standardize_labels(fact: DataFrame, spellings: DataFrame) -> DataFrame:
    """The fact with each label replaced by its standard spelling; NULL and all else stay."""
    out = fact
    for column in LABEL_COLUMNS:
        standards = spellings.where(F.col("column_name") == column).select(F.col("spelling").alias(column), "standard")
        out = skew_safe_left_join(out, standards, column).withColumn(column, F.coalesce("standard", column)).drop("standard")
    return out.select(*fact.columns)
