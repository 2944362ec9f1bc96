"""Ranked lexical search over an index whose documents are grouped by length.

A document's score for a query sums weight(term) * impact(tf, m) over the query's terms. ``m``
is a whole number that grows with the document's length, so documents of equal ``m`` form a
*stratum* in which the impact depends on tf alone: it is computed once per tf. A stratum holds
its postings as one list of documents per (term, tf).

A stratum's greatest tf of each term bounds the score of all its documents. A search first
visits, for every query, the strata with the greatest bounds. The scores found there are
thresholds for the rest: a query skips each stratum whose bound lies below its threshold, and
the thresholds rise while a task reads on. Nothing else is left out, so the ranking is exact.

Queries are answered in blocks of bounded size; each block is sent to all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import map_batches, text_bytes, written
from .textarrays import LOWER, chunks, pieces

# Terms are runs of ASCII letters and digits and of everything beyond ASCII.
BETWEEN = np.array([not (chr(b).isalnum() or b > 127) for b in range(256)])
STRATUM_DOCUMENTS, STRATUM_POSTINGS = 2048, 1_000_000
QUERY_BLOCK, QUERY_BLOCK_TERMS = 256, 50_000
NO_KEY = np.iinfo(np.int64).max
_EXACT = 2**53


def _counted_terms(df: DataFrame, key: str, text: str, only: np.ndarray | None = None) -> DataFrame:
    """(key, n, terms, tfs): all terms of a text with repeats, its different terms (as hashes)
    and how often each occurs; only those of the sorted array ``only``, if given."""
    shared = df.sparkSession.sparkContext.broadcast(only)

    def make():
        known = shared.value

        def step(batch: pa.RecordBatch) -> dict:
            n, terms, tfs, ends = [], [], [], [np.zeros(1, np.int64)]
            for chunk in chunks(batch.column("bytes")):
                found = pieces(chunk, BETWEEN, LOWER[chunk.data])
                n.append(found.counts())
                term, text_of = found.hash.view(np.int64), found.text
                if known is not None:
                    at = np.minimum(np.searchsorted(known, term), max(len(known) - 1, 0))
                    inside = known[at] == term if len(known) else np.zeros(len(term), bool)
                    term, text_of = term[inside], text_of[inside]
                names, code = np.unique(term, return_inverse=True)
                pair, tf = np.unique(text_of * max(len(names), 1) + code, return_counts=True)
                terms.append(names[pair % max(len(names), 1)] if len(names) else names)
                tfs.append(tf)
                ends.append(ends[-1][-1] + np.searchsorted(pair, np.arange(1, len(chunk) + 1) * max(len(names), 1)))
            offsets = pa.array(np.concatenate(ends), pa.int32())
            return {"key": batch.column("key"), "n": np.concatenate(n),
                    "terms": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(terms), pa.int64())),
                    "tfs": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(tfs), pa.int32()))}
        return step

    given = df.select(F.col(key).alias("key"), text_bytes(text).alias("bytes"))
    kind = given.schema["key"].dataType.simpleString()
    return map_batches(given, make, f"key {kind}, n long, terms array<long>, tfs array<int>")


@dataclass
class Index:
    """``strata`` is a written table; ``documents`` counts those with a term, ``terms`` all
    terms with repeats."""

    strata: DataFrame
    documents: int
    terms: int


def _strata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in the order of ``m`` to strata rows; a large stratum gives several rows."""
    part, number = TaskContext.get().partitionId(), 0
    keys, terms, tfs, postings, current = [], [], [], 0, None

    def flush() -> pa.RecordBatch:
        term, tf = np.concatenate(terms), np.concatenate(tfs).astype(np.int64)
        doc = np.repeat(np.arange(len(keys)), [len(t) for t in terms])
        order = np.lexsort((doc, tf, term))
        term, tf, doc = term[order], tf[order], doc[order]
        first = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (tf[1:] != tf[:-1])]))
        row = [(part << 32) + number, current, keys, term[first], tf[first], np.append(first, len(doc)), doc]
        kinds = [pa.int64(), pa.int64(), *map(pa.list_, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))]
        names = ["stratum", "m", "keys", "terms", "tfs", "starts", "members"]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

    for batch in batches:
        values = [batch.column(c) for c in ("terms", "tfs")]
        flat, ends = [v.flatten().to_numpy() for v in values], np.cumsum(np.append(0, values[0].value_lengths().to_numpy()))
        ids = batch.column("key").fill_null(NO_KEY).to_numpy()
        for i, m in enumerate(batch.column("m").to_numpy()):
            if keys and (m != current or len(keys) >= STRATUM_DOCUMENTS or postings >= STRATUM_POSTINGS):
                yield flush()
                keys, terms, tfs, postings, number = [], [], [], 0, number + 1
            current = m
            keys.append(ids[i])
            terms.append(flat[0][ends[i]:ends[i + 1]])
            tfs.append(flat[1][ends[i]:ends[i + 1]])
            postings += len(terms[-1])
    if keys:
        yield flush()


def index_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", queries: DataFrame | None = None,
                    query_text: str = "text", most_terms: int = 2_000_000) -> Index:
    """Index every row of ``docs`` by its whole text; ``key`` is a column of whole numbers.

    With ``queries`` only their terms are kept, which makes the index of a single search much
    smaller; should they have more than ``most_terms`` terms, all terms are kept.
    """
    only = None
    if queries is not None:
        wanted = _counted_terms(queries, query_text, query_text).select(F.explode("terms").alias("term")).distinct()
        picked = [r.term for r in wanted.limit(most_terms + 1).collect()]
        only = np.sort(np.array(picked, np.int64)) if len(picked) <= most_terms else None
    counted = written(_counted_terms(docs.withColumn(key, F.col(key).cast("long")), key, text, only), "counted-terms")
    total = counted.where("n > 0").agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    m = F.expr(f"25 + (75 * n * {total.documents}L) div {max(total.terms, 1)}L")
    ordered = counted.where(F.size("terms") > 0).select("key", m.alias("m"), "terms", "tfs") \
        .repartitionByRange("m", "key").sortWithinPartitions("m", "key")
    strata = ordered.mapInArrow(_strata, "stratum long, m long, keys array<long>, terms array<long>, tfs array<int>, "
                                         "starts array<int>, members array<int>")
    return Index(written(strata, "index-strata"), total.documents, total.terms)


@dataclass
class _Queries:
    """A block of queries: sorted terms, and per query (row) the weight of each term (column),
    times its repeats in the query."""

    terms: np.ndarray
    weights: np.ndarray

    def kept(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``terms`` the queries have, and the columns of those."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        return known, at[known]

    def product(self, queries: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """Weights times impacts, exact: as doubles while every sum stays below 2**53."""
        weights = self.weights[np.ix_(queries, columns)]
        if weights.sum(axis=1).max(initial=0) * 1_000_000 < _EXACT:
            return (weights.astype(np.float64) @ impacts.astype(np.float64)).astype(np.int64)
        return weights @ impacts


class _Best:
    """The best ``k`` rows of every query so far, in one table sorted by query and rank."""

    def __init__(self, queries: int, k: int, least: np.ndarray | None = None):
        self.k, self.rows = k, np.zeros((3, 0), np.int64)  # query, score, key
        self.least = np.ones(queries, np.int64) if least is None else least.copy()

    def add(self, query: np.ndarray, score: np.ndarray, key: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([query, score, key])], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.k]
        last = rows[:, place == self.k - 1]
        self.least[last[0]] = np.maximum(self.least[last[0]], last[1])

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(r, pa.int64()) for r in self.rows], ["query", "score", "key"])


def _impacts(tfs: np.ndarray, m: int) -> np.ndarray:
    """The impact of each posting list, computed once per different tf."""
    tf, which = np.unique(tfs, return_inverse=True)
    return ((1_000_000_000 * tf) // (1000 * tf + 8 * m))[which]


def _visit(strata: DataFrame, shared, k: int, least: np.ndarray | None, bounds_only: bool = False) -> DataFrame:
    """(query, score, key): per task the best ``k`` documents of every query, none below
    ``least``. With ``bounds_only`` the strata with the greatest bounds instead of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: _Queries = shared.value
        best = _Best(len(queries.weights), k, least)
        everyone = np.arange(len(queries.weights))
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: column[i] for name, column in zip(batch.schema.names, batch.columns, strict=True)}
                terms, tfs = (row[c].values.to_numpy().astype(np.int64) for c in ("terms", "tfs"))
                known, columns = queries.kept(terms)
                if not len(columns):
                    continue
                impacts = _impacts(tfs[known], row["m"].as_py())
                # Lists are sorted by term and tf: the last one of a term has its greatest tf.
                last = np.append(columns[1:] != columns[:-1], True)
                bound = queries.product(everyone, columns[last], impacts[last, None])[:, 0]
                live = np.flatnonzero(bound >= best.least)
                if bounds_only:
                    best.add(live, bound[live], np.full(len(live), row["stratum"].as_py()))
                    continue
                if not len(live):
                    continue
                keys = row["keys"].values.to_numpy()
                starts, members = row["starts"].values.to_numpy(), row["members"].values.to_numpy()
                lengths = np.diff(starts)
                place = np.cumsum(last) - last
                table = np.zeros((int(last.sum()), len(keys)), np.int64)
                table[np.repeat(place, lengths[known]), members[np.repeat(known, lengths)]] = np.repeat(impacts, lengths[known])
                score = queries.product(live, columns[last], table)
                q, d = np.nonzero(score >= best.least[live, None])
                best.add(live[q], score[q, d], keys[d])
        if best.rows.shape[1]:
            yield best.batch()

    used = strata.select("stratum", "m", "terms", "tfs") if bounds_only else strata
    return used.mapInArrow(run, "query long, score long, key long")


def _best_per_query(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(index: Index, queries: DataFrame, item: str = "item_id", text: str = "text", k: int = 10,
           first_strata: int = 2) -> DataFrame:
    """(item, rank, key, score): the ``k`` best documents of every query with a score above 0.

    Equal scores go by ascending key, NULL last. A query without terms, NULL included, finds
    nothing. Rows equal in id and text are one query; texts that share an id are ranked apart.
    """
    spark = queries.sparkSession
    asked = written(_counted_terms(queries.select(item, text).distinct(), item, text).where("n > 0"), "queries")
    kind = asked.schema["key"].dataType.simpleString()
    size = asked.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.size("terms")), F.lit(0)).alias("terms")).first()
    blocks = max(1, math.ceil(size.n / QUERY_BLOCK), math.ceil(size.terms / QUERY_BLOCK_TERMS))
    frequency = index.strata.select(F.explode(F.arrays_zip(
        "terms", F.transform(F.sequence(F.lit(1), F.size("terms")), lambda i: F.element_at("starts", i + 1) - F.element_at("starts", i))
        .alias("documents"))).alias("p")).groupBy(F.col("p.terms").alias("term")).agg(F.sum("p.documents").alias("df"))
    terms_asked = asked.select(F.explode("terms").alias("term")).distinct()
    frequency = written(frequency.join(terms_asked, "term"), "document-frequencies")
    answers = None
    for block in range(blocks):
        mine = asked.where(F.pmod(F.xxhash64("key", "terms"), F.lit(blocks)) == block)
        rows = mine.collect()
        df = {r.term: r.df for r in frequency.join(mine.select(F.explode("terms").alias("term")).distinct(), "term").collect()}
        terms = np.array(sorted(df), np.int64)
        if not rows or not len(terms):
            continue
        weight = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * df[t] + 1))) for t in terms.tolist()], np.int64)
        weights = np.zeros((len(rows), len(terms)), np.int64)
        for q, r in enumerate(rows):
            held = np.array([(t, tf) for t, tf in zip(r.terms, r.tfs, strict=True) if t in df], np.int64).reshape(-1, 2)
            columns = np.searchsorted(terms, held[:, 0])
            weights[q, columns] = weight[columns] * held[:, 1]
        shared = spark.sparkContext.broadcast(_Queries(terms, weights))
        seeds = _best_per_query(_visit(index.strata, shared, first_strata, None, bounds_only=True), first_strata)
        names = sorted({r.key for r in seeds.select("key").collect()})
        first = F.col("stratum").isin(names)
        early = written(_best_per_query(_visit(index.strata.where(first), shared, k, None), k), "first-strata")
        least = np.ones(len(rows), np.int64)
        for r in early.where(F.col("rank") == k).collect():
            least[r["query"]] = max(r.score, 1)
        late = _visit(index.strata.where(~first), shared, k, least)
        ranked = _best_per_query(early.drop("rank").union(late), k)
        named = spark.createDataFrame([(q, r.key) for q, r in enumerate(rows)], f"query long, item {kind}")
        found = ranked.join(F.broadcast(named), "query").select(
            F.col("item").alias(item), "rank", F.nullif(F.col("key"), F.lit(int(NO_KEY))).alias("key"), "score")
        answers = found if answers is None else answers.union(found)
    if answers is None:
        return spark.createDataFrame([], f"`{item}` {kind}, rank int, key long, score long")
    return answers
