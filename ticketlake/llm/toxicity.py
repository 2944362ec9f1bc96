"""Toxic texts by compression distance: which of two dictionaries explains a passage better.

One Zstandard dictionary is built from toxic texts and one from ordinary texts. Both start
with the same common words; each goes on with the words that its own class uses far more
often than the other, the most telling ones last. A text is read in short windows of words.
A window compresses to fewer bytes with the dictionary that knows more of it, so the bytes
saved by the toxic one tell where a text turns toxic, however long and harmless the rest is.

Savings below ``least_saving`` bytes are noise and count nothing. The savings of a whole text,
by their sum per window and by their greatest, are calibrated to a probability on labelled
texts that the dictionaries haven't seen.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import join_to_texts, map_batches, text_bytes, written

WINDOW_WORDS, WINDOW_STEP = 6, 5
COMMON_BYTES, CLASS_BYTES = 4000, 500


def windows(text: bytes) -> list[bytes]:
    """Runs of ``WINDOW_WORDS`` words, A-Z lower-cased; each shares its last word with the next."""
    words = text.lower().split()
    return [b" " + b" ".join(words[i:i + WINDOW_WORDS]) + b" "
            for i in range(0, max(1, len(words) - WINDOW_WORDS + WINDOW_STEP), WINDOW_STEP)] if words else []


def _compressor(dictionary: bytes):
    import zstandard

    bare = zstandard.ZstdCompressionParameters(
        window_log=14, chain_log=12, hash_log=12, search_log=4, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_LAZY, write_content_size=False, write_checksum=False, write_dict_id=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=bare)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=bare).compress


@dataclass
class CompressionModel:
    """The two dictionaries, and the calibration of (1, log saving per window, greatest saving)."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray
    least_saving: int

    def judge(self):
        """A function from a text to its evidence; make one per task."""
        toxic, ordinary = _compressor(self.toxic), _compressor(self.ordinary)

        def evidence(text: bytes) -> tuple[float, float, float]:
            parts = windows(text)
            saved = [s for w in parts if (s := len(ordinary(w)) - len(toxic(w))) >= self.least_saving]
            return 1.0, float(np.log(0.01 + sum(saved) / (len(parts) + 20))), float(min(max(saved, default=0), 12))
        return evidence

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ self.weights, -500, 500)))


def _dictionaries(toxic: list[bytes], ordinary: list[bytes], least_lift: float = 4.5) -> tuple[bytes, bytes]:
    """Dictionary contents from the numbers of texts that hold each word. Zstandard reaches the
    end of a dictionary most cheaply, so words are put in front of better ones."""
    texts = [Counter(w for t in group for w in set(t.lower().split()) if len(w) <= 64) for group in (toxic, ordinary)]
    sizes = len(toxic) + 1, len(ordinary) + 1

    def lift(word: bytes, own: int) -> float:
        return (texts[own][word] + 0.5) / sizes[own] / ((texts[1 - own][word] + 0.5) / sizes[1 - own])

    def joined(words: list[bytes], size: int) -> bytes:
        out = b" "
        for word in words:
            if len(out) + len(word) + 1 > size:
                break
            if b" " + word not in out:
                out = b" " + word + out
        return out.rjust(size)

    telling = [{w for w, n in texts[own].items() if n >= max(3, 0.004 * sizes[own]) and lift(w, own) > least_lift}
               for own in (0, 1)]
    both = texts[0] + texts[1]
    neutral = both.keys() - telling[0] - telling[1]
    common = joined(sorted(neutral, key=lambda w: (-both[w], w)), COMMON_BYTES)
    best = [sorted(telling[own], key=lambda w: (-texts[own][w] * np.log(lift(w, own)), w)) for own in (0, 1)]
    return common + joined(best[0], CLASS_BYTES), common + joined(best[1], CLASS_BYTES)


def _calibrated(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's steps, with a slight pull towards 0."""
    w = np.zeros(evidence.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(evidence @ w, -500, 500)))
        slope = evidence.T @ (weight * (toxic - p)) - 0.01 * w
        curve = (evidence * (weight * p * (1 - p))[:, None]).T @ evidence + 0.01 * np.eye(len(w))
        w = w + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return w


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          sample_per_class: int = 3000, longest: int = 100_000, least_saving: int = 2) -> CompressionModel:
    """Fit on about ``sample_per_class`` different texts of each class, picked by a hash, none
    over ``longest`` bytes. Half of them make the dictionaries, half the calibration.

    Rows without a text or without a label of 0 or 1 teach nothing. With labelled texts
    of one class only every score is that class, without any it is 0.
    """
    texts = docs.select(F.col(key), text_bytes(text).alias("bytes")).withColumn("name", F.xxhash64("bytes")) \
        .where((F.length("bytes") > 0) & (F.length("bytes") <= longest))
    # Texts stay where they are: their hashes meet the labels, and only picked ones are fetched.
    known = written(texts.select(key, "name").join(labels.select(key, F.col(label).alias("toxic"))
                                                   .where(F.col("toxic").isin(0, 1)), key)
                    .groupBy("toxic", "name").agg(F.count(F.lit(1)).alias("rows")), "labelled-texts")
    sizes = {r.toxic: r for r in known.groupBy("toxic").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("texts")).collect()}
    if len(sizes) < 2:
        return CompressionModel(b" " * 8, b" " * 8, np.array([500.0 if 1 in sizes else -500.0, 0, 0]), least_saving)
    share: Column = F.lit(0.0)
    for value, r in sizes.items():
        share = F.when(F.col("toxic") == value, F.lit(min(1.0, sample_per_class / r.texts))).otherwise(share)
    names = written(known.where(F.pmod("name", F.lit(1_000_003)) < share * 1_000_003).select("toxic", "name").coalesce(1), "picked-texts")
    picked = join_to_texts(texts.select("name", "bytes"), names, "name") \
        .groupBy("toxic", "name").agg(F.first("bytes").alias("bytes")).collect()
    halves = [[sorted(bytes(r.bytes) for r in picked if r.toxic == c and (r.name >> 24) % 2 == half) for c in (1, 0)]
              for half in (0, 1)]
    model = CompressionModel(*_dictionaries(*halves[0]), np.zeros(3), least_saving)
    evidence = model.judge()
    rows = [(evidence(t), float(c), sizes[c].rows / max(len(texts), 1)) for c, texts in zip((1, 0), halves[1], strict=True) for t in texts]
    if rows:
        seen, toxic, weight = (np.array(x) for x in zip(*rows, strict=True))
        model.weights = _calibrated(seen, toxic, weight / weight.mean())
    return model


def score(docs: DataFrame, model: CompressionModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) per row of ``docs``: the probability that its whole text is toxic. NULL and
    empty texts have no window and get the score of a text without any saving."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        evidence = shared.value.judge()

        def step(batch: pa.RecordBatch) -> dict:
            seen = np.array([evidence(t.as_py()) for t in batch.column("__bytes")])
            return {key: batch.column(0), "score": shared.value.probability(seen)}
        return step

    given = docs.select(F.col(key), text_bytes(text).alias("__bytes"))
    return map_batches(given, make, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")
