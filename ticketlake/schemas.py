"""Schemas of the raw, staged and mart tables, and of the file ledger and listing.

Every id is a string and every time is a ``timestamp_ntz`` (UTC wall time, no zone).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
TS = TimestampNTZType()
D = DateType()
L = LongType()


def struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_CUSTOMERS = struct(
    ("customer_id", S), ("name", S), ("gender", S), ("date_of_birth", D), ("signup_date", D),
    ("email", S), ("address", S), ("load_timestamp", TS),
)
RAW_AGENTS = struct(
    ("agent_id", S), ("name", S), ("experience", S), ("state", S), ("load_timestamp", TS),
)
RAW_CALL_LOGS = struct(
    ("call_id", S), ("customer_id", S), ("complaint_category", S), ("agent_id", S),
    ("call_start_time", TS), ("call_end_time", TS), ("resolution_status", S),
    ("call_logs_generation_date", TS), ("load_timestamp", TS),
)
RAW_WEBFORMS = struct(
    ("request_id", S), ("customer_id", S), ("complaint_category", S), ("agent_id", S),
    ("resolution_status", S), ("request_date", TS), ("resolution_date", TS),
    ("webform_generation_date", TS), ("load_timestamp", TS),
)
RAW_SOCIAL_MEDIA = struct(
    ("complaint_id", S), ("customer_id", S), ("complaint_category", S), ("agent_id", S),
    ("resolution_status", S), ("request_date", TS), ("resolution_date", TS),
    ("media_channel", S), ("media_complaint_generation_date", TS), ("load_timestamp", TS),
)

RAW_TABLES: dict[str, StructType] = {
    "customers": RAW_CUSTOMERS,
    "agents": RAW_AGENTS,
    "call_logs": RAW_CALL_LOGS,
    "webforms": RAW_WEBFORMS,
    "social_media": RAW_SOCIAL_MEDIA,
}

# Raw tables keep the lake object each row came from, so loads stay traceable and replaceable.
LINEAGE_COLUMN = "source_file"

STG_CUSTOMERS = struct(
    ("customer_id", S), ("customer_name", S), ("gender", S), ("date_of_birth", D),
    ("signup_date", D), ("email", S), ("address", S), ("load_timestamp", TS),
)
STG_AGENTS = struct(
    ("agent_id", S), ("agent_name", S), ("experience_type", S), ("state", S), ("load_timestamp", TS),
)
COMPLAINT = struct(
    ("complaint_id", S), ("customer_id", S), ("agent_id", S), ("complaint_category", S),
    ("resolution_status", S), ("complaint_date", TS), ("resolution_date", TS),
    ("channel", S), ("load_timestamp", TS),
)
COMPLAINT_COLUMNS = COMPLAINT.fieldNames()

DIM_CUSTOMERS = struct(
    ("customer_id", S), ("customer_name", S), ("gender", S), ("date_of_birth", D),
    ("signup_date", D), ("email", S), ("address", S), ("last_load_ts", TS),
)
DIM_AGENTS = struct(
    ("agent_id", S), ("agent_name", S), ("experience_type", S), ("state", S), ("last_load_ts", TS),
)

LAKE_LISTING = struct(("object_key", S), ("size", L), ("last_modified", TS), ("etag", S))
LEDGER = struct(
    ("table_name", S), ("file_path", S), ("file_etag", S), ("file_size", L),
    ("last_modified", TS), ("processed_at", TS), ("rows_loaded", L),
)
LOADABLE_FILES = struct(
    ("table_name", S), ("object_key", S), ("file_path", S), ("size", L),
    ("last_modified", TS), ("etag", S),
)
QUALITY_RESULT = StructType([
    StructField("model", S, True), StructField("column_name", S, True),
    StructField("rule", S, True), StructField("failures", L, True),
    StructField("passed", BooleanType(), True),
])
LOAD_SUMMARY = struct(("table_name", S), ("status", S), ("files", L), ("rows", L))
STRING_ARRAY = ArrayType(S)
