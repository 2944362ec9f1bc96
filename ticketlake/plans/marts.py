"""Mart models and the analyses built on them.

Dimensions are type-1: rebuilt in full, one current row per key. The complaint fact is
the union of the three staged channels; its first build keeps every row, and later runs
merge a delta into the existing fact (``merge_fact``). The fact never joins the
dimensions; ``complaints_with_dimensions`` is the star query that does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.text import clean_email
from ticketlake.operators.dedup import latest_per_key, max_per_key
from ticketlake.operators.merge import high_water_mark, newer_than, union_all, upsert
from ticketlake.operators.skew import skew_safe_left_join
from ticketlake.schemas import COMPLAINT_COLUMNS

# Fact columns after the id and before the stamp: the tie-break order between two
# versions of one complaint stamped at the same moment.
COMPLAINT_TIEBREAK = [c for c in COMPLAINT_COLUMNS if c not in ("complaint_id", "load_timestamp")]


def dim_customers(stg: DataFrame) -> DataFrame:
    """Current row per customer id, with the e-mail trimmed and lower-cased."""
    cleaned = stg.withColumn("email", clean_email(F.col("email")))
    latest = latest_per_key(
        cleaned, ["customer_id"], ["load_timestamp"],
        ["customer_name", "gender", "date_of_birth", "signup_date", "email", "address"],
    )
    return latest.select(
        "customer_id", "customer_name", "gender", "date_of_birth", "signup_date", "email",
        "address", F.col("load_timestamp").alias("last_load_ts"),
    )


def _versions(stg: DataFrame, key: str, details: list[str]) -> DataFrame:
    """One row per version of a key's details, with the span of stamps in which it held.

    A key's state at a stamp is its greatest row there; equal successive states are one
    version. The window sees one row per key and stamp, however often a row repeats.
    """
    states = latest_per_key(stg.select(key, *details, "load_timestamp"), [key, "load_timestamp"], details)
    in_order = Window.partitionBy(key).orderBy("load_timestamp")
    before = F.lag(F.struct(*details)).over(in_order)
    versions = states.withColumn("same", before.eqNullSafe(F.struct(*details))).where(~F.col("same"))
    return versions.select(key, *details, F.col("load_timestamp").alias("valid_from"),
                           F.lead("load_timestamp").over(in_order).alias("valid_to"))


def dim_customers_history(stg: DataFrame) -> DataFrame:
    """Versions of every customer's details, with the e-mail trimmed and lower-cased."""
    details = ["customer_name", "gender", "date_of_birth", "signup_date", "email", "address"]
    return _versions(stg.withColumn("email", clean_email(F.col("email"))), "customer_id", details)


def dim_agents_history(stg: DataFrame) -> DataFrame:
    """Versions of every agent's roster entry."""
    return _versions(stg, "agent_id", ["agent_name", "experience_type", "state"])


def dim_agents(stg: DataFrame) -> DataFrame:
    """Current row per agent id; values of older roster snapshots never mix in."""
    latest = latest_per_key(stg, ["agent_id"], ["load_timestamp"],
                            ["agent_name", "experience_type", "state"])
    return latest.select("agent_id", "agent_name", "experience_type", "state",
                         F.col("load_timestamp").alias("last_load_ts"))


def dim_agents_column_max(stg: DataFrame) -> DataFrame:
    """Older agent dimension: each column's maximum per agent, taken independently."""
    return max_per_key(stg, ["agent_id"]).select(
        "agent_id", "agent_name", "experience_type", "state",
        F.col("load_timestamp").alias("last_load_ts"),
    )


def fact_complaints(calls: DataFrame, webforms: DataFrame, social: DataFrame) -> DataFrame:
    """Full build: every staged complaint of all three channels, repeats included."""
    return union_all(*(df.select(*COMPLAINT_COLUMNS) for df in (calls, webforms, social)))


def newest_per_complaint(staged: DataFrame, keys=("complaint_id",)) -> DataFrame:
    """One row per complaint id: greatest stamp, ties to the greatest remaining columns."""
    return latest_per_key(staged, list(keys), ["load_timestamp"], COMPLAINT_TIEBREAK)


def fact_changes(existing: DataFrame, staged: DataFrame, use_mark: bool = True,
                 mark: Column | None = None, keys: tuple[str, ...] = ("complaint_id",)) -> DataFrame:
    """The rows an incremental fact run brings in: the newest staged row per key.

    With ``use_mark`` only staged rows stamped strictly above the existing fact's greatest
    stamp enter (an empty fact passes everything). Without it, ``staged`` is the delta as
    given, e.g. the rows of every pending file. ``keys`` defaults to the complaint id alone,
    so one id used by two channels keeps one row; ``("complaint_id", "channel")`` keeps both.
    """
    if use_mark:
        staged = newer_than(staged, mark if mark is not None else high_water_mark(existing))
    return newest_per_complaint(staged, keys=keys)


def merge_fact(existing: DataFrame, staged: DataFrame, use_mark: bool = True,
               mark: Column | None = None, keys: tuple[str, ...] = ("complaint_id",)) -> DataFrame:
    """Incremental fact run: every row of ``fact_changes`` replaces all existing rows of its key."""
    return upsert(existing, fact_changes(existing, staged, use_mark, mark, keys), list(keys))


def complaints_with_dimensions(fact: DataFrame, customers: DataFrame, agents: DataFrame,
                               hot_fraction: float = 0.01) -> DataFrame:
    """Each fact row with its customer's and agent's current attributes (NULL when unknown).

    Both lookups are left joins on exact ids, so the row count equals the fact's. The fact
    is the large, skewed side: one corporate customer holds a large share of calls, and
    many rows have no agent. Customers holding at least ``hot_fraction`` of the fact, and
    NULL keys, are salted over several partitions (``operators.skew``); for agents only the
    NULL keys are spread, which needs no counting pass. Adaptive execution still broadcasts
    a dimension when its measured size allows.
    """
    cust = customers.select("customer_id", "customer_name", "gender", "email")
    agent = agents.select("agent_id", "agent_name", F.col("state").alias("agent_state"))
    with_customer = skew_safe_left_join(fact, cust, "customer_id", fraction=hot_fraction)
    joined = skew_safe_left_join(with_customer, agent, "agent_id", hot=[])
    return joined.select(*COMPLAINT_COLUMNS, "customer_name", "gender", "email",
                         "agent_name", "agent_state")


def complaints_point_in_time(fact: DataFrame, customers: DataFrame, agents: DataFrame) -> DataFrame:
    """Each fact row with its customer's and agent's details as they were known at its date.

    ``customers`` and ``agents`` are the histories above. A complaint made before the first
    version gets that one; without a date, or with an unknown id, the details are NULL. A
    key's versions travel as one sorted array, so each join finds at most one row per
    complaint and hot customers can be salted, which a join on time spans would not allow.
    """
    def with_details(rows: DataFrame, history: DataFrame, key: str, details: dict[str, str]) -> DataFrame:
        version = F.struct("valid_from", *[F.col(c).alias(name) for c, name in details.items()])
        per_key = history.groupBy(key).agg(F.sort_array(F.collect_list(version)).alias("_versions"))
        joined = skew_safe_left_join(rows, per_key, key)
        known = F.filter("_versions", lambda v: v["valid_from"] <= F.col("complaint_date"))
        then = F.when(F.col("complaint_date").isNotNull(),
                      F.coalesce(F.try_element_at(known, F.lit(-1)), F.try_element_at("_versions", F.lit(1))))
        return joined.withColumn("_then", then).select(*rows.columns, *[F.col("_then")[n].alias(n) for n in details.values()])

    with_customer = with_details(fact, customers, "customer_id",
                                 {c: c for c in ("customer_name", "gender", "email", "address")})
    return with_details(with_customer, agents, "agent_id",
                        {"agent_name": "agent_name", "experience_type": "experience_type", "state": "agent_state"})


def latest_complaint_versions(fact: DataFrame) -> DataFrame:
    """Current state of each complaint: newest row per (complaint id, channel)."""
    return newest_per_complaint(fact, keys=("complaint_id", "channel"))


def cross_channel_id_collisions(fact: DataFrame) -> DataFrame:
    """Complaint ids used by two or more channels, with their channels and total rows."""
    per_id = fact.groupBy("complaint_id").agg(
        F.sort_array(F.collect_set("channel")).alias("channels"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_id.where(F.size("channels") >= 2)
