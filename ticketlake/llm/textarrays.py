"""Words, lines and their 64-bit hashes for whole batches of texts, as NumPy arrays.

Tasks that need Python receive texts as Arrow binary columns. The helpers here find the
words (or lines) of all texts of a batch at once and hash them with a polynomial over the
bytes modulo 2**64, so no Python object is made per word. Two different words collide with
a probability of about 2**-60.

Batches are cut into chunks of half a megabyte of text (never inside a text), which bounds
the memory of a task whatever the lengths of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 500_000
CHUNK_TEXTS = 100_000
_RNG = np.random.default_rng(20240229)
_BYTE_CODE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_LANE = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, bool)
WHITE[[32, 9, 10, 11, 12, 13]] = True
NEWLINE = np.zeros(256, bool)
NEWLINE[10] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        steps = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[name] = np.multiply.accumulate(steps)
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64-bit integers)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Chunk:
    """Some consecutive texts: their bytes end to end, and where each text starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array within each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_texts: int = CHUNK_TEXTS) -> Iterator[Chunk]:
    """Cut a binary array into chunks of about ``max_bytes`` and at most ``max_texts``; NULL
    counts as empty. A single text is never cut: its arrays take some 40 times its bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null(b"")
    kind = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), first + max_texts, len(texts))
        a, b = offsets[first], offsets[last]
        yield Chunk(first, data[a:b], offsets[first:last + 1] - a)
        first = last


@dataclass
class Pieces:
    """Words or lines of a chunk: byte ranges, the text each belongs to, and 64-bit hashes."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def pieces(chunk: Chunk, separators: np.ndarray, data: np.ndarray | None = None) -> Pieces:
    """Maximal runs of non-separator bytes; ``data`` may hold a case-folded copy."""
    data = chunk.data if data is None else data
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~separators[data]
    edge = np.zeros(n + 1, bool)
    edge[chunk.offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    start = np.flatnonzero(inside & (~before | edge))
    end = np.flatnonzero(before & (~inside | edge))
    code = np.concatenate([[np.uint64(0)],
                           np.cumsum(_BYTE_CODE[data] * _power_table("up", _BASE, n), dtype=np.uint64)])
    value = (code[end] - code[start]) * _power_table("down", _BASE_INVERSE, n + 1)[start]
    first = np.searchsorted(start, chunk.offsets)
    text = np.repeat(np.arange(len(chunk)), np.diff(first))
    return Pieces(start, end, text, first, mix(value))


def windows(words: Pieces, size: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` consecutive words of one text, and its first word's index.

    With ``whole_if_short`` a text of fewer words, but not none, gives its whole sequence.
    """
    n = len(words.hash)
    total = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        same = words.text[k:] == words.text[: n - k]
        total[: n - k] += np.where(same, words.hash[k:] * _LANE[k % 64] + np.uint64(k), np.uint64(0))
    left = words.first[1:][words.text] - np.arange(n)
    keep = left >= size
    if whole_if_short:
        keep |= (left == words.counts()[words.text]) & (left < size)
    at = np.flatnonzero(keep)
    return mix(total[at]), at


def repeated(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per entry: occurs more than once in its text; and: is a later copy of an earlier one."""
    key = mix(values ^ mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    same = ordered[1:] == ordered[:-1]
    again, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    later[order[1:][same]] = True
    return again, later
