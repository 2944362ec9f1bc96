"""Runs of the operators over a table folder: each takes (spark, tables_dir) and returns the
rows a report or a check needs. ``tables_dir`` holds ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    decontaminate,
    docstats,
    langid,
    lexical,
    linededup,
    mixing,
    negatives,
    ngramjoin,
    quality,
    rulelists,
    tokenfiles,
    toxicity,
    urlfilter,
)
from .frames import fold, table, written

from ticketlake.session import new_workspace

HELD_OUT_FOLDS = 5
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


# How the word-level tokenizer cuts a lower-cased word.
WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def word_encoding() -> tokenfiles.Encoding:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names; it drops white space."""
    return tokenfiles.Encoding.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                                         end_id=1, by_word=True, pieces=WORD_PIECES)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token files of all documents and return what they hold, read back."""
    path = new_workspace(spark, "token-files")
    tokenfiles.write_tokens(table(spark, tables_dir, "documents"), path, word_encoding())
    return tokenfiles.token_checksums(spark, path).withColumnRenamed("key", "doc_id")


def mixture_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix at 150 % of the corpus takes."""
    docs = table(spark, tables_dir, "documents")
    sizes = written(docs.select("doc_id", "source", mixing.count_words().alias("size")), "mix-sizes")
    chosen = mixing.thresholds(sizes, mixing.source_targets(sizes))
    return mixing.with_copies(sizes, chosen).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by 90 % of their three-word shingles."""
    return ngramjoin.near_duplicates(table(spark, tables_dir, "documents"), words=3, percent=90)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    statistics = written(docstats.text_statistics(table(spark, tables_dir, "documents")), "text-statistics")
    held_out = fold("doc_id", HELD_OUT_FOLDS) == 0
    model = quality.train(statistics, table(spark, tables_dir, "labels").where(~held_out))
    return statistics.select("doc_id", held_out.alias("held_out"), model.score().alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found, the verdict, and the items
    that lie there with a few words changed."""
    docs, items = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    found = F.coalesce(F.transform("items", lambda i: i.cast("string")), F.array().cast("array<string>"))
    return decontaminate.mark(docs, items, near=True).select(
        "doc_id", "n_words", "n_hit", F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(found), ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
        F.array_sort(F.coalesce(F.transform("near_items", lambda i: i.cast("string")), F.array().cast("array<string>"))).alias("near_items"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed base rules and a learned decision list over the statistics of every document."""
    statistics = written(docstats.text_statistics(table(spark, tables_dir, "documents")), "text-statistics")
    rules = rulelists.learn(statistics, table(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & rules.accepts()).alias("kept"), rules.first_match().alias("rule"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    model = urlfilter.train(urlfilter.labelled_urls(spark))
    return urlfilter.judge(table(spark, tables_dir, "pages"), model, URL_RULES)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them. Every text with a letter
    gets a learned language; ``rejected`` says that it lies far from all of them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", HELD_OUT_FOLDS) == 0
    model = langid.train(docs.where(~held_out))
    return langid.identify(docs.select("doc_id", "text"), model, keep_text=False).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one holds."""
    return linededup.remove_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))


def search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    items = table(spark, tables_dir, "benchmark")
    index = lexical.index_documents(table(spark, tables_dir, "documents"), queries=items)
    return lexical.search(index, items).select("item_id", "rank", F.col("key").alias("doc_id"), "score")


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for one in a hundred embeddings. Components are taken in 256ths, and one
    label in seven is moved on, so that labels and clusters of vectors disagree."""
    given = table(spark, tables_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = given.where(finite).select(F.col("vec_id").alias("id"), moved.alias("label"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return negatives.mine(rows, rows.where(F.col("id") % 100 == 0))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, held_out = table(spark, tables_dir, "documents"), fold("doc_id", HELD_OUT_FOLDS) == 0
    model = toxicity.train(docs.where(~held_out), table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
