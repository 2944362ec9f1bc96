"""Staging models: the raw tables renamed into the shapes the marts read.

Each model is one projection and a not-null filter on the business key. Values are copied
exactly: no trimming, case folding or id repair happens here, so quality rules see the
source's dirt. All three complaint models share one shape and carry a channel tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.text import lower_email
from ticketlake.operators.columns import project, require_key, tag


def stg_customers(raw: DataFrame) -> DataFrame:
    """Customers: ``name`` becomes ``customer_name``; e-mail lower-cased but not trimmed."""
    return project(require_key(raw, "customer_id"), {
        "customer_id": "customer_id",
        "customer_name": "name",
        "gender": "gender",
        "date_of_birth": "date_of_birth",
        "signup_date": "signup_date",
        "email": lower_email(F.col("email")),
        "address": "address",
        "load_timestamp": "load_timestamp",
    })


def stg_agents(raw: DataFrame) -> DataFrame:
    """Agents: ``name`` -> ``agent_name``, ``experience`` -> ``experience_type`` (text as typed)."""
    return project(require_key(raw, "agent_id"), {
        "agent_id": "agent_id",
        "agent_name": "name",
        "experience_type": "experience",
        "state": "state",
        "load_timestamp": "load_timestamp",
    })


# Raw complaint table -> its id, opening and closing columns, and its channel.
COMPLAINT_SOURCES = {
    "call_logs": ("call_id", "call_start_time", "call_end_time", "call"),
    "webforms": ("request_id", "request_date", "resolution_date", "webform"),
    "social_media": ("complaint_id", "request_date", "resolution_date", "social"),
}


def complaint_rows(raw: DataFrame, table_name: str) -> DataFrame:
    """Every raw row in the common complaint shape, rows without an id included."""
    id_col, opened, closed, channel = COMPLAINT_SOURCES[table_name]
    return project(raw, {
        "complaint_id": id_col,
        "customer_id": "customer_id",
        "agent_id": "agent_id",
        "complaint_category": "complaint_category",
        "resolution_status": "resolution_status",
        "complaint_date": opened,
        "resolution_date": closed,
        "channel": tag("channel", channel),
        "load_timestamp": "load_timestamp",
    })


def stg_call_logs(raw: DataFrame) -> DataFrame:
    """Calls: start and end are the complaint and resolution dates, resolved or not."""
    return require_key(complaint_rows(raw, "call_logs"), "complaint_id")


def stg_webforms(raw: DataFrame) -> DataFrame:
    """Web forms: the request date is the complaint date."""
    return require_key(complaint_rows(raw, "webforms"), "complaint_id")


def stg_social_media(raw: DataFrame) -> DataFrame:
    """Social media: the request date is the complaint date; ``media_channel`` is dropped."""
    return require_key(complaint_rows(raw, "social_media"), "complaint_id")


STAGING_MODELS = {
    "customers": stg_customers,
    "agents": stg_agents,
    "call_logs": stg_call_logs,
    "webforms": stg_webforms,
    "social_media": stg_social_media,
}

# Staged model name of each raw table, as quality rules refer to them.
STAGING_NAMES = {
    "customers": "stg_customers",
    "agents": "stg_agents",
    "call_logs": "stg_call_logs",
    "webforms": "stg_webforms",
    "social_media": "stg_social_media",
}


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a staging model as a temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
