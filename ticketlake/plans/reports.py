"""Reports over the current state of complaints (newest version per id and channel).

Each report groups before it joins: complaint rows are reduced per group with partial
aggregation first, so a hot customer or agent costs one partial row per task, and only the
small per-group result meets a dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Statuses of finished complaints, in lower case; sources differ in case and spaces.
FINISHED = ("resolved", "closed")


def _finished(status: str) -> Column:
    return F.coalesce(F.lower(F.trim(status)).isin(*FINISHED), F.lit(False))


def resolution_summary(current: DataFrame) -> DataFrame:
    """Per channel and category: complaints, resolved, open, and resolution seconds.

    ``timed`` counts resolved complaints whose resolution is at or after their opening, and
    ``resolution_seconds`` sums those durations in whole seconds; their ratio is the mean.
    """
    seconds = F.expr("timestampdiff(MICROSECOND, complaint_date, resolution_date) div 1000000")
    timed = _finished("resolution_status") & (F.col("resolution_date") >= F.col("complaint_date"))
    return current.groupBy("channel", "complaint_category").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_if(_finished("resolution_status")).alias("resolved"),
        F.count_if(~_finished("resolution_status")).alias("open"),
        F.count_if(timed).alias("timed"),
        F.coalesce(F.sum(F.when(timed, seconds)), F.lit(0)).cast("bigint").alias("resolution_seconds"),
    )


def agent_open_backlog(current: DataFrame, agents: DataFrame) -> DataFrame:
    """Per agent id with open complaints: open counts per channel, the oldest open complaint
    date, and the agent's current name and state (NULL for ids the roster does not know)."""
    open_rows = current.where(~_finished("resolution_status") & F.col("agent_id").isNotNull())
    per_agent = open_rows.groupBy("agent_id").agg(
        F.count_if(F.col("channel") == "call").alias("open_calls"),
        F.count_if(F.col("channel") == "webform").alias("open_webforms"),
        F.count_if(F.col("channel") == "social").alias("open_social"),
        F.min("complaint_date").alias("oldest_open"),
    )
    roster = agents.select("agent_id", "agent_name", "state")
    return per_agent.join(roster, "agent_id", "left").select(
        "agent_id", "agent_name", "state", "open_calls", "open_webforms", "open_social", "oldest_open")


def daily_intake(fact: DataFrame) -> DataFrame:
    """Per calendar day of the complaint date and channel: rows and distinct complaint ids."""
    return fact.groupBy(F.to_date("complaint_date").alias("complaint_day"), "channel").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("complaint_id").alias("complaints"),
    )


def contact_episodes(current: DataFrame, gap_hours: int = 168) -> DataFrame:
    """Per customer, runs of complaints over all channels that lie at most ``gap_hours`` apart.

    Complaints of one customer in the same time slot of that length always belong together. So
    they are summed per slot first, and the window only sees one row per customer and slot,
    however many complaints a customer has.
    """
    gap = gap_hours * 3_600_000_000
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', complaint_date)")
    slots = current.where("customer_id IS NOT NULL AND complaint_date IS NOT NULL") \
        .groupBy("customer_id", (micros - F.pmod(micros, F.lit(gap))).alias("slot")).agg(
            F.min("complaint_date").alias("first"), F.max("complaint_date").alias("last"),
            F.count(F.lit(1)).alias("n"), F.collect_set("channel").alias("channels"))
    in_order = Window.partitionBy("customer_id").orderBy("slot")
    apart = F.timestamp_diff("MICROSECOND", F.lag("last").over(in_order), F.col("first")) > gap
    numbered = slots.withColumn("starts", F.coalesce(apart, F.lit(False)).cast("int")) \
        .withColumn("episode", F.sum("starts").over(in_order))
    return numbered.groupBy("customer_id", "episode").agg(
        F.min("first").alias("first_complaint"), F.max("last").alias("last_complaint"), F.sum("n").alias("complaints"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("channels")))).alias("channels")).drop("episode")


def customer_overview(customers: DataFrame, current: DataFrame) -> DataFrame:
    """Each known customer with a summary of all their complaints (current states).

    Complaints are first counted per customer, channel, category and state, so a customer who
    holds a large share of them is a few rows before anything is gathered.
    """
    counted = current.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "channel", "complaint_category").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("resolution_status").eqNullSafe("Resolved")).alias("open"),
        F.max("complaint_date").alias("last"))
    per_category = counted.groupBy("customer_id", "complaint_category").agg(
        F.sum("n").alias("n"), F.sum("open").alias("open"), F.max("last").alias("last"), F.collect_set("channel").alias("channels"))
    # Among equally frequent categories the least one wins: its order is the smallest first.
    frequent = F.when(F.col("complaint_category").isNotNull(), F.struct((-F.col("n")).alias("n"), "complaint_category"))
    summary = per_category.groupBy("customer_id").agg(
        F.sum("n").alias("complaints"), F.sum("open").alias("open_complaints"), F.max("last").alias("last_complaint"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("channels")))).alias("channels"), F.min(frequent).alias("top"))
    return customers.join(summary, "customer_id", "left").select(
        "customer_id", "customer_name", "email", F.coalesce("complaints", F.lit(0)).alias("complaints"),
        F.coalesce("open_complaints", F.lit(0)).alias("open_complaints"), "last_complaint",
        F.coalesce("channels", F.array().cast("array<string>")).alias("channels"), F.col("top.complaint_category").alias("top_category"))


def daily_open_complaints(current: DataFrame, channels: Sequence[str] = ("call", "webform", "social")) -> DataFrame:
    """Per calendar day and channel: complaints opened, closed, and open at the day's end.

    A resolved complaint closes at its resolution, but never before it opened. Complaints
    without a date, and resolved ones without a resolution date, are left out. The running sum
    sees one row per day and channel.
    """
    resolved = F.col("resolution_status").eqNullSafe("Resolved")
    dated = current.where(F.col("complaint_date").isNotNull() & (~resolved | F.col("resolution_date").isNotNull()))
    closed = F.when(resolved, F.greatest("resolution_date", "complaint_date"))
    events = dated.select("channel", F.explode(F.array(
        F.struct(F.to_date("complaint_date").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.to_date(closed).alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("e")) \
        .where("e.day is not null").groupBy("channel", "e.day").agg(F.sum("e.opened").alias("opened"), F.sum("e.closed").alias("closed"))
    span = events.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")) \
        .withColumn("channel", F.explode(F.array(*map(F.lit, channels))))
    filled = days.join(events, ["day", "channel"], "left").fillna(0, ["opened", "closed"])
    so_far = Window.partitionBy("channel").orderBy("day")
    return filled.select("day", "channel", "opened", "closed", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open"))
