"""From raw documents to token files: the stages of corpus preparation in order.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run`` writes each
result as Parquet in the shared folder and hands it to the next stage. All stages but the last
keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.llm import decontaminate, langid, mixing, ngramjoin, tokenfiles
from ticketlake.llm.frames import table, written
from ticketlake.llm.queries import word_encoding
from ticketlake.session import new_workspace


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that are in no language of the corpus, or have no letter."""
    names = ("__language", "__score", "__rejected")
    return langid.identify(docs, langid.train(docs), names=names).where("not __rejected").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return ngramjoin.one_per_group(docs)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return decontaminate.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target sizes; documents the mix repeats are there twice."""
    return mixing.mix(docs)


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files and return what they hold per document."""
    path = new_workspace(spark, "training-tokens")
    tokenfiles.write_tokens(docs, path, word_encoding())
    return tokenfiles.token_checksums(spark, path).withColumnRenamed("key", "doc_id")


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark_texts),
    ("mixing", mixed_sources),
    ("tokens", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's result."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
