"""Spark session settings and the shared workspace folder that jobs write to.

Jobs that write intermediate snapshots or scratch tables put them under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by all executors and survives the
loss of any one of them. A local session without that setting gets a fresh folder under
the system temp directory, which is only acceptable because a local session has one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of this library should carry. UTC keeps any zoned helper that
# Spark applies to our zone-less timestamps an identity; AQE re-plans joins at run time,
# splits skewed join partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ticketlake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job scratch tables.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on the context).
    Only a local session may fall back to a new temp folder; a cluster session without the
    setting is an error, since a machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="ticketlake-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/ticketlake/{purpose}-{uuid.uuid4().hex[:12]}"
