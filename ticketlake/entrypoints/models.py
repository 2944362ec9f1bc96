"""Staging, mart, quality and analysis runs over a folder of landed tables.

Each function takes a session and the folder holding the feed tables. Staging views are
published as views, dimensions and the full fact are written to a fresh mart folder under
the checkpoint root and returned as written; analyses return lazy DataFrames. The feed
tables serve as the raw tables (every landed row), as they hold the rows of every lake file
ever written.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.jobs.marts import MartStore
from ticketlake.operators import quality
from ticketlake.operators.merge import union_all
from ticketlake.operators.profile import profile
from ticketlake.plans import marts, repairs, reports, staging
from ticketlake.plans.rules import ACCEPTED_STATUSES, LIVE_RULES, STRICT_RULES
from ticketlake.schemas import RAW_TABLES
from ticketlake.session import new_workspace
from ticketlake.sources.tables import TableSet


class Models:
    """The staging views, dimensions and full fact over one table folder, built once each."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.tables = TableSet(spark, tables_dir)

    def raw(self, table_name: str) -> DataFrame:
        return self.tables.raw(table_name)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw("customers"))

    @cached_property
    def stg_agents(self) -> DataFrame:
        return staging.stg_agents(self.raw("agents"))

    @cached_property
    def stg_call_logs(self) -> DataFrame:
        return staging.stg_call_logs(self.raw("call_logs"))

    @cached_property
    def stg_webforms(self) -> DataFrame:
        return staging.stg_webforms(self.raw("webforms"))

    @cached_property
    def stg_social_media(self) -> DataFrame:
        return staging.stg_social_media(self.raw("social_media"))

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers)

    @cached_property
    def dim_agents(self) -> DataFrame:
        return marts.dim_agents(self.stg_agents)

    @cached_property
    def fact_complaints(self) -> DataFrame:
        return marts.fact_complaints(self.stg_call_logs, self.stg_webforms, self.stg_social_media)

    def by_name(self) -> dict[str, DataFrame]:
        """Models under the names quality rules use."""
        return {
            "stg_customers": self.stg_customers,
            "stg_agents": self.stg_agents,
            "stg_call_logs": self.stg_call_logs,
            "stg_webforms": self.stg_webforms,
            "stg_social_media": self.stg_social_media,
            "dim_customers": self.dim_customers,
            "dim_agents": self.dim_agents,
            "fact_complaints": self.fact_complaints,
        }


def _staged_view(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    model = getattr(Models(spark, tables_dir), staging.STAGING_NAMES[table])
    return staging.publish_view(model, staging.STAGING_NAMES[table])


def stg_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged customers, published as the view ``stg_customers``."""
    return _staged_view(spark, tables_dir, "customers")


def stg_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged agents, published as the view ``stg_agents``."""
    return _staged_view(spark, tables_dir, "agents")


def stg_call_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged calls in the complaint shape, published as the view ``stg_call_logs``."""
    return _staged_view(spark, tables_dir, "call_logs")


def stg_webforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged web-form requests, published as the view ``stg_webforms``."""
    return _staged_view(spark, tables_dir, "webforms")


def stg_social_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged social-media complaints, published as the view ``stg_social_media``."""
    return _staged_view(spark, tables_dir, "social_media")


def _store(spark: SparkSession, purpose: str) -> MartStore:
    return MartStore(spark, new_workspace(spark, purpose))


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension: newest staged row per customer id, published in full."""
    return _store(spark, "dim-customers").publish_dimension("dim_customers", Models(spark, tables_dir).dim_customers)


def dim_customers_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every customer's details with their time spans, published in full."""
    model = marts.dim_customers_history(Models(spark, tables_dir).stg_customers)
    return _store(spark, "customer-history").publish_dimension("dim_customers_history", model)


def quarantine_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints kept out of the clean fact, with the rules they break."""
    m = Models(spark, tables_dir)
    rows = union_all(*(staging.complaint_rows(m.raw(t), t) for t in staging.COMPLAINT_SOURCES))
    _, held = _store(spark, "gate").gate_complaints(repairs.with_broken_rules(rows, m.dim_customers))
    return held


def relink_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full fact with damaged customer and agent ids repaired, written as a new snapshot."""
    m, store = Models(spark, tables_dir), _store(spark, "relink")
    return store.write_fact(repairs.relink(store.write_fact(m.fact_complaints), m.dim_customers, m.dim_agents, store.publish_dimension))


def standardize_complaint_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full fact with one spelling per category and status, written as a new snapshot.

    The replaced spellings are published beside it as ``label_spellings``.
    """
    store = _store(spark, "labels")
    fact = store.write_fact(Models(spark, tables_dir).fact_complaints)
    spellings = store.publish_dimension("label_spellings", repairs.label_spellings(fact))
    return store.write_fact(repairs.standardize_labels(fact, spellings))


def customer_contact_episodes(spark: SparkSession, tables_dir: str, gap_hours: int = 168) -> DataFrame:
    """Each customer's complaints over all channels, joined into episodes by their distance."""
    current = marts.latest_complaint_versions(Models(spark, tables_dir).fact_complaints)
    return reports.contact_episodes(current, gap_hours)


def dim_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agent dimension: newest staged row per agent id, published in full."""
    return _store(spark, "dim-agents").publish_dimension("dim_agents", Models(spark, tables_dir).dim_agents)


def dim_agents_column_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older agent dimension: per-column maxima per agent id, published in full."""
    model = marts.dim_agents_column_max(Models(spark, tables_dir).stg_agents)
    return _store(spark, "dim-agents-max").publish_dimension("dim_agents", model)


def fact_complaints_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First full build of the complaint fact over all three channels, written as snapshot 0."""
    return _store(spark, "fact").write_fact(Models(spark, tables_dir).fact_complaints)


def not_null_check(spark: SparkSession, tables_dir: str, model: str = "stg_call_logs",
                   column: str = "agent_id") -> DataFrame:
    """Rows of ``model`` whose ``column`` is NULL."""
    return quality.not_null(Models(spark, tables_dir).by_name()[model], column)


def unique_check(spark: SparkSession, tables_dir: str, model: str = "fact_complaints",
                 column: str = "complaint_id") -> DataFrame:
    """Repeated non-NULL values of ``model.column`` with their counts."""
    return quality.unique(Models(spark, tables_dir).by_name()[model], column)


def accepted_values_check(spark: SparkSession, tables_dir: str, model: str = "stg_call_logs",
                          column: str = "resolution_status",
                          values: tuple[str, ...] = ACCEPTED_STATUSES) -> DataFrame:
    """Values of ``model.column`` outside ``values`` with their counts."""
    return quality.accepted_values(Models(spark, tables_dir).by_name()[model], column, values)


def relationships_check(spark: SparkSession, tables_dir: str, model: str = "fact_complaints",
                        column: str = "customer_id", parent: str = "dim_customers",
                        field: str = "customer_id") -> DataFrame:
    """Child rows of ``model`` whose key has no row in ``parent``."""
    models = Models(spark, tables_dir).by_name()
    return quality.relationships(models[model], column, models[parent], field)


def _published(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The staging views and the marts as written, under the names quality rules use."""
    m, store = Models(spark, tables_dir), _store(spark, "checked-marts")
    return m.by_name() | {
        "dim_customers": store.publish_dimension("dim_customers", m.dim_customers),
        "dim_agents": store.publish_dimension("dim_agents", m.dim_agents),
        "fact_complaints": store.write_fact(m.fact_complaints)}


def quality_suite_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18 declared rules over published marts, one result row each."""
    return quality.run_checks(_published(spark, tables_dir), LIVE_RULES)


def quality_suite_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declared rules plus the stricter set, one result row each."""
    return quality.run_checks(_published(spark, tables_dir), STRICT_RULES)


def complaints_with_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complaint with its customer's and agent's current attributes."""
    m = Models(spark, tables_dir)
    return marts.complaints_with_dimensions(m.fact_complaints, m.dim_customers, m.dim_agents)


def complaints_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complaint with its customer's and agent's details as they were known when it was made."""
    m = Models(spark, tables_dir)
    return marts.complaints_point_in_time(m.fact_complaints, marts.dim_customers_history(m.stg_customers),
                                          marts.dim_agents_history(m.stg_agents))


def latest_complaint_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest row per complaint id and channel."""
    return marts.latest_complaint_versions(Models(spark, tables_dir).fact_complaints)


def cross_channel_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint ids staged in more than one channel."""
    return marts.cross_channel_id_collisions(Models(spark, tables_dir).fact_complaints)


def complaint_resolution_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolution counts and times per channel and category, over current complaint states."""
    return reports.resolution_summary(marts.latest_complaint_versions(Models(spark, tables_dir).fact_complaints))


def agent_open_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open complaints per agent and channel, with the agent's current roster entry."""
    m = Models(spark, tables_dir)
    return reports.agent_open_backlog(marts.latest_complaint_versions(m.fact_complaints), m.dim_agents)


def daily_complaint_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct complaints per complaint day and channel."""
    return reports.daily_intake(Models(spark, tables_dir).fact_complaints)


def customer_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service-desk table: every known customer with a summary of their complaints, published in full."""
    m = Models(spark, tables_dir)
    overview = reports.customer_overview(m.dim_customers, marts.latest_complaint_versions(m.fact_complaints))
    return _store(spark, "customer-overview").publish_dimension("customer_overview", overview)


def profile_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, blank and distinct values and the range of every column of the raw tables."""
    tables = Models(spark, tables_dir)
    return union_all(*(profile(tables.raw(name).select(*schema.fieldNames())).select(F.lit(name).alias("table_name"), "*")
                       for name, schema in RAW_TABLES.items()))


def daily_open_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints opened, closed and still open for every day and channel."""
    return reports.daily_open_complaints(marts.latest_complaint_versions(Models(spark, tables_dir).fact_complaints))
