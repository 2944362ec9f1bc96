"""Names and addresses shared by every job: raw tables, their lake prefixes, the bucket URL.

A ``LakeLayout`` is passed to the jobs that need it, so a deployment with another bucket or
other folder names changes one object instead of the code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Raw table name -> lake prefix its extract writes to and its loader reads from.
DEFAULT_PREFIXES: dict[str, str] = {
    "customers": "raw_datas/customers/",
    "agents": "raw_datas/agents/",
    "call_logs": "raw_datas/callcenters/",
    "webforms": "raw_datas/webforms/",
    "social_media": "raw_datas/socialmedias/",
}

# URL of the lake bucket; ledger paths are this followed by the object key.
DEFAULT_BUCKET_URL = "s3://cs-raw-lake-demo/"

# Raw table name -> name of the table that holds every row its lake files carry.
FEED_TABLES: dict[str, str] = {
    "customers": "customer_feed",
    "agents": "agent_sheet",
    "call_logs": "call_log_feed",
    "webforms": "webform_feed",
    "social_media": "social_feed",
}

COMPLAINT_TABLES = ("call_logs", "webforms", "social_media")

# Raw complaint table -> its business key column, which staging renames to complaint_id.
COMPLAINT_ID_COLUMNS: dict[str, str] = {
    "call_logs": "call_id",
    "webforms": "request_id",
    "social_media": "complaint_id",
}

# Raw table -> channel tag carried into the fact table.
CHANNELS: dict[str, str] = {
    "call_logs": "call",
    "webforms": "webform",
    "social_media": "social",
}


@dataclass(frozen=True)
class LakeLayout:
    """Where the lake lives and which prefix each raw table loads from."""

    bucket_url: str = DEFAULT_BUCKET_URL
    prefixes: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_PREFIXES))

    def prefix(self, table_name: str) -> str:
        return self.prefixes[table_name]

    @property
    def table_names(self) -> list[str]:
        return list(self.prefixes)


# Lake column names (source headers after normalization) -> raw column names, per raw table.
# Lake files keep the names their sources use; loading binds them to the raw tables by name.
LAKE_RENAMES: dict[str, dict[str, str]] = {
    "customers": {"dateofbirth": "date_of_birth"},
    "agents": {},
    "call_logs": {
        "callid": "call_id", "customerid": "customer_id", "agentid": "agent_id",
        "resolutionstatus": "resolution_status", "calllogsgenerationdate": "call_logs_generation_date",
    },
    "webforms": {
        "customerid": "customer_id", "agentid": "agent_id", "resolutionstatus": "resolution_status",
        "webformgenerationdate": "webform_generation_date",
    },
    "social_media": {
        "customerid": "customer_id", "agentid": "agent_id", "resolutionstatus": "resolution_status",
        "mediacomplaintgenerationdate": "media_complaint_generation_date",
    },
}
