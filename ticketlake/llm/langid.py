"""Language identification by nearest centroid over hashed TF-IDF letter trigrams.

A text becomes a vector of byte trigrams (letters only, lower-cased, everything else one
space) hashed into ``DIMENSIONS`` cells: square root of the count times the inverse document
frequency, scaled to unit length. Every language has several centroids, found by spherical
k-means, so dialects and registers of one language need not share one mean. The nearest
centroid by cosine names the language.

A text is *rejected* when its cosine to the nearest centroid is below ``slack`` times the
least that training texts of that language and of the same length class reached.

Document frequencies cover every labelled text. Centroids are fitted on at most about
``sample_per_language`` texts of each language, picked by a hash of their bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .frames import map_batches, text_bytes
from .textarrays import LOWER, Chunk, chunks

DIMENSIONS = 4096
UNKNOWN = "und"
LENGTH_CLASSES = 6
TEXTS_AT_ONCE = 500  # a text takes DIMENSIONS counts, however short it is

_LETTERS = LOWER.copy()
_LETTERS[[c for c in range(128) if not chr(c).isalpha()]] = 32


def trigram_counts(chunk: Chunk) -> np.ndarray:
    """Texts x DIMENSIONS matrix of trigram counts; trigrams of white space alone don't count."""
    b = _LETTERS[chunk.data].astype(np.uint32)
    if len(b) < 3:
        return np.zeros((len(chunk), DIMENSIONS), np.float32)
    code = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA6B)) ^ (b[2:] * np.uint32(0xC2B2AE35))
    cell = ((code * np.uint32(0x27D4EB2F)) >> np.uint32(20)).astype(np.int64)
    text = np.repeat(np.arange(len(chunk)), np.diff(chunk.offsets))
    keep = (text[:-2] == text[2:]) & ((b[1:-1] != 32) | ((b[:-2] != 32) & (b[2:] != 32)))
    cells = (text[:-2] * DIMENSIONS + cell)[keep]
    return np.bincount(cells, minlength=len(chunk) * DIMENSIONS).reshape(len(chunk), DIMENSIONS).astype(np.float32)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = np.sqrt(counts) * idf
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)


def length_class(counts: np.ndarray) -> np.ndarray:
    """0 for under 16 trigrams, then one class per factor of four."""
    total = np.maximum(counts.sum(axis=1), 1)
    return np.clip(np.log2(total) / 2 - 1, 0, LENGTH_CLASSES - 1).astype(int)


@dataclass
class LanguageModel:
    """idf per cell, centroids (one per row) with their language, the least cosine seen in
    training per language and length class, and the languages' shares, which break ties."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray
    prior: np.ndarray

    def judge(self, counts: np.ndarray, slack: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest centroid, cosine to it, and whether the text is too far from it."""
        if not self.languages:
            n = len(counts)
            return np.full(n, -1), np.zeros(n), np.ones(n, bool)
        cosine = vectors(counts, self.idf) @ self.centroids.T + self.prior * 1e-6
        best = cosine.argmax(axis=1)
        score = np.clip(cosine[np.arange(len(best)), best], 0, 1)
        return best, score, (score < self.least[best, length_class(counts)] * slack) & (counts.sum(axis=1) > 0)


def _kmeans(v: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts from texts far from each other, so reruns agree."""
    seeds = [int((v @ v.mean(axis=0)).argmax())]
    near = v @ v[seeds[0]]
    while len(seeds) < min(k, len(v)):
        seeds.append(int(near.argmin()))
        near = np.maximum(near, v @ v[seeds[-1]])
    c = v[seeds]
    for _ in range(rounds):
        owner = (v @ c.T).argmax(axis=1)
        c = np.stack([v[owner == j].mean(axis=0) if (owner == j).any() else c[j] for j in range(len(c))])
        c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-9)
    return c


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", clusters: int = 4,
          sample_per_language: int = 1500) -> LanguageModel:
    """Fit on the rows whose ``text`` and ``lang`` are not NULL."""
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()) \
        .select(text_bytes(text).alias("bytes"), F.col(lang).cast("string").alias("lang"))

    def frequencies():
        def step(batch: pa.RecordBatch) -> dict:
            total = np.zeros(DIMENSIONS, np.int64)
            for chunk in chunks(batch.column(0), max_texts=TEXTS_AT_ONCE):
                total += (trigram_counts(chunk) > 0).sum(axis=0)
            return {"cell": np.arange(-1, DIMENSIONS), "n": np.append(batch.num_rows, total)}
        return step

    df = {r.cell: r.n for r in map_batches(rows.select("bytes"), frequencies, "cell int, n long")
          .groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    total = df.get(-1, 0)
    idf = np.log((1 + total) / (1 + np.array([df.get(i, 0) for i in range(DIMENSIONS)]))).astype(np.float32) + 0.05

    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel(idf, np.zeros((0, DIMENSIONS), np.float32), [], np.zeros((0, LENGTH_CLASSES)), np.zeros(0))
    share = F.lit(1.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, F.lit(min(1.0, sample_per_language / n))).otherwise(share)
    # Copies of a text are picked together, so they are made one before they meet in a task.
    picked = rows.where(F.pmod(F.xxhash64("bytes"), F.lit(1_000_003)) < share * 1_000_003).dropDuplicates(["lang", "bytes"])

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        texts = group["bytes"].sort_values().tolist()
        counts = np.concatenate([trigram_counts(c) for c in chunks(pa.array(texts, pa.binary()), max_texts=TEXTS_AT_ONCE)])
        v = vectors(counts, idf)
        c = _kmeans(v, clusters)
        best, size = (v @ c.T).max(axis=1), length_class(counts)
        least = np.array([best[size == s].min() if (size == s).any() else np.nan for s in range(LENGTH_CLASSES)])
        seen = np.flatnonzero(~np.isnan(least))
        least = np.interp(np.arange(LENGTH_CLASSES), seen, least[seen])
        return pd.DataFrame({"lang": group["lang"].iloc[0], "k": range(len(c)),
                             "centroid": list(c.astype(np.float32)), "least": [least] * len(c)})

    fitted = picked.groupBy("lang").applyInPandas(
        cluster, "lang string, k int, centroid array<float>, least array<double>").collect()
    fitted = sorted(fitted, key=lambda r: (r.lang, r.k))
    return LanguageModel(idf, np.array([r.centroid for r in fitted], np.float32).reshape(-1, DIMENSIONS),
                         [r.lang for r in fitted], np.array([r.least for r in fitted]).reshape(-1, LENGTH_CLASSES),
                         np.array([sizes[r.lang] / sum(sizes.values()) for r in fitted]))


def identify(df: DataFrame, model: LanguageModel, text: str = "text", slack: float = 0.25,
             keep_text: bool = True, names: tuple[str, str, str] = ("lang_pred", "lang_score", "lang_rejected")) -> DataFrame:
    """``df`` with the language, its score and whether it is rejected, in columns called
    ``names`` (columns of these names are replaced).

    A text that is NULL or has no letter gets ``und``, score 0 and is rejected; a text too far
    from every centroid keeps its nearest language but is rejected too. A text too short for a
    trigram gets the commonest language and is kept. Without ``keep_text`` the text column is
    left out of the result.
    """
    kept = df.drop(*names, *([] if keep_text else [text]))
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(model)
    passed = kept.columns

    def make():
        m = shared.value
        languages = np.array([*m.languages, UNKNOWN], object)

        def step(batch: pa.RecordBatch) -> dict:
            parts = [m.judge(trigram_counts(c), slack) for c in chunks(batch.column("__bytes"), max_texts=TEXTS_AT_ONCE)]
            best, score, far = (np.concatenate(x) for x in zip(*parts, strict=True))
            letters = batch.column("__letters").to_numpy(zero_copy_only=False)
            out = {name: batch.column(name) for name in passed}
            judged = languages[np.where(letters, best, -1)].tolist(), np.where(letters, score, 0.0), far | ~letters
            return out | dict(zip(names, judged, strict=True))
        return step

    schema = T.StructType([*kept.schema, *map(T.StructField, names, (T.StringType(), T.DoubleType(), T.BooleanType()))])
    given = df.select(*[F.col(f"`{c}`") for c in passed], text_bytes(text).alias("__bytes"),
                      F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("__letters"))
    return map_batches(given, make, schema)
