"""Statistics of whole texts that quality models and rules build on.

Words are runs of bytes other than ASCII white space. Every statistic is a count, so ratios
are formed later as Spark expressions (``shares``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import map_batches, text_bytes
from .textarrays import NEWLINE, WHITE, Chunk, chunks, pieces, repeated, windows

REPEAT_WINDOW = 8

STATISTICS = {
    "n_chars": "code points",
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_upper": "ASCII capitals",
    "n_digits": "ASCII digits",
    "n_punctuation": "characters of .,;:!?",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line of the text",
    "n_distinct_words": "different words",
    "n_repeat_words": "words in 8-word windows found twice or more in the text, the first included",
}


def _bytes_of(characters: str) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(characters.encode())] = True
    return flags


_SYMBOL, _DIGIT, _PUNCTUATION = _bytes_of("#*$%&|<>"), _bytes_of("0123456789"), _bytes_of(".,;:!?")
_UPPER = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def chunk_statistics(chunk: Chunk) -> dict[str, np.ndarray]:
    data, texts = chunk.data, len(chunk)
    words = pieces(chunk, WHITE)
    n_words = words.counts()
    out = {
        "n_chars": chunk.per_text(_STARTS_CHARACTER[data]),
        "n_words": n_words,
        "word_chars": chunk.per_text((_STARTS_CHARACTER & ~WHITE)[data]),
        "n_symbols": chunk.per_text(_SYMBOL[data]),
        "n_upper": chunk.per_text(_UPPER[data]),
        "n_digits": chunk.per_text(_DIGIT[data]),
        "n_punctuation": chunk.per_text(_PUNCTUATION[data]),
    }
    lines = pieces(chunk, NEWLINE)
    worded = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_text = lines.text[worded]
    _, later = repeated(lines.hash[worded], line_text)
    out["n_lines"] = np.bincount(line_text, minlength=texts)
    out["n_dup_lines"] = np.bincount(line_text[later], minlength=texts)
    _, later = repeated(words.hash, words.text)
    out["n_distinct_words"] = n_words - np.bincount(words.text[later], minlength=texts)
    runs, at = windows(words, REPEAT_WINDOW)
    again, _ = repeated(runs, words.text[at])
    edge = np.zeros(len(words.hash) + REPEAT_WINDOW + 1, np.int64)
    np.add.at(edge, at[again], 1)
    np.add.at(edge, at[again] + REPEAT_WINDOW, -1)
    covered = np.cumsum(edge)[: len(words.hash)] > 0
    out["n_repeat_words"] = np.bincount(words.text[covered], minlength=texts)
    return out


def text_statistics(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: its ``key`` and the counts of ``STATISTICS`` (all 0 for NULL)."""

    def make():
        def step(batch: pa.RecordBatch) -> dict:
            parts = [chunk_statistics(c) for c in chunks(batch.column(1))]
            return {key: batch.column(0)} | {k: np.concatenate([p[k] for p in parts]) for k in STATISTICS}
        return step

    given = df.select(F.col(key), text_bytes(text).alias("__bytes"))
    kind = df.schema[key].dataType.simpleString()
    return map_batches(given, make, f"`{key}` {kind}, " + ", ".join(f"{k} long" for k in STATISTICS))


def shares() -> dict[str, Column]:
    """Ratios of the counts that mean the same for texts of any length.

    The divisor is widened by about a sentence, so one capital or one repeated line doesn't
    mark a very short text; a text without words has 0 throughout.
    """

    def ratio(a: str, b: str, widen: int) -> Column:
        return F.col(a) / (F.col(b) + F.lit(float(widen)))

    words = F.log1p(F.col("n_words").cast("double"))
    return {
        "word_length": (F.col("word_chars") + F.lit(50.0)) / (F.col("n_words") + F.lit(10.0)),
        "symbol_share": ratio("n_symbols", "n_chars", 50),
        "upper_share": ratio("n_upper", "n_chars", 50),
        "digit_share": ratio("n_digits", "n_chars", 50),
        "punctuation_share": ratio("n_punctuation", "n_chars", 50),
        # Vocabularies grow with a power of the length, so long texts aren't marked down.
        "vocabulary": F.when(words > 0, F.log1p(F.col("n_distinct_words").cast("double")) / words).otherwise(F.lit(1.0)),
        "dup_line_share": ratio("n_dup_lines", "n_lines", 10),
        "repeat_share": ratio("n_repeat_words", "n_words", 50),
    }
