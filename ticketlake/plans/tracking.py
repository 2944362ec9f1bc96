"""Plans that combine the ledger with the feed rows: what is loaded, what is pending.

Feed rows are matched to files by their lake object key (``source_file``); ledger rows
name files by URL, which is the bucket URL followed by that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.paths import key_of_url
from ticketlake.layout import COMPLAINT_ID_COLUMNS, COMPLAINT_TABLES, LakeLayout
from ticketlake.operators.files import loadable_files, pending_files
from ticketlake.operators.merge import union_all
from ticketlake.operators.skew import skew_safe_join
from ticketlake.plans.marts import fact_complaints
from ticketlake.plans.staging import STAGING_MODELS


def recorded_keys(ledger: DataFrame, table_name: str, bucket_url: str) -> DataFrame:
    """Object keys the ledger records for one raw table (URLs of other buckets dropped)."""
    keys = ledger.where(F.col("table_name") == table_name).select(
        key_of_url(F.col("file_path"), bucket_url).alias("object_key"))
    return keys.where(F.col("object_key").isNotNull())


def rows_of_files(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Feed rows whose ``source_file`` is one of ``files.object_key`` (semi join).

    The file list is broadcast when its estimated size allows (the usual case: one row per
    file); a longer list takes a salted join, as one file may hold a large share of rows.
    """
    return skew_safe_join(feed, files.select(F.col("object_key").alias("source_file")), "source_file", "left_semi")


def loaded_rows(feed: DataFrame, ledger: DataFrame, table_name: str, layout: LakeLayout) -> DataFrame:
    """Feed rows of files that the ledger records as loaded into ``table_name``."""
    return rows_of_files(feed, recorded_keys(ledger, table_name, layout.bucket_url))


def pending_for(listing: DataFrame, ledger: DataFrame, layout: LakeLayout) -> DataFrame:
    """``pending_files`` of the listing against the ledger."""
    return pending_files(loadable_files(listing, layout), ledger)


def staged_fact(raw_by_table: dict[str, DataFrame]) -> DataFrame:
    """Full fact build from the three raw complaint tables."""
    return fact_complaints(*(STAGING_MODELS[t](raw_by_table[t]) for t in COMPLAINT_TABLES))


def file_stamps(raw_by_table: dict[str, DataFrame]) -> DataFrame:
    """Per complaint file: its stamp and its number of rows with a non-NULL staged id."""
    parts = []
    for table in COMPLAINT_TABLES:
        id_col = COMPLAINT_ID_COLUMNS[table]
        per_file = (raw_by_table[table].where(F.col(id_col).isNotNull())
                    .groupBy(F.col("source_file").alias("object_key"))
                    .agg(F.max("load_timestamp").alias("load_timestamp"),
                         F.count(F.lit(1)).alias("staged_rows")))
        parts.append(per_file.select(F.lit(table).alias("table_name"), "object_key",
                                     "load_timestamp", "staged_rows"))
    return union_all(*parts)
