"""Token ids of a corpus as compact files with access to single documents.

Documents lie in ascending order of their key. The ids of each one are compressed by
themselves with Zstandard, against one dictionary that was trained on id arrays of the same
corpus, so short documents compress well and can be read alone. Frames are grouped into
blocks; a block row also carries its offset index (keys, counts, places) and the hash of its
dictionary. Blocks and dictionary are Parquet tables, so Spark commits the files of finished
tasks only, and the index is read without the frames.

    path/blocks       part, block, keys, starts, counts, lengths, frames, dictionary_hash
    path/dictionary   hash, dictionary, id_bytes
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .frames import map_batches, text_bytes

BLOCK_BYTES = 4_000_000
DICTIONARY_BYTES = 64_000
WORD_MEMORY = 40_000_000  # bytes per generation of remembered words
SIGN_MEMORY = 4_000_000  # the same for runs of signs and digits
ENTRY_BYTES = 200  # what Python needs to keep one entry, besides its text and ids

# Characters that Unicode normalization leaves alone and that are no white space.
_LATIN = "[!-~\u00a1-\u012f]+"


@dataclass(frozen=True)
class Encoding:
    """How texts become ids: the tokenizer's JSON, the id that ends a document, and whether
    the tokenizer treats every white-space separated word by itself.

    ``by_word`` holds for tokenizers that drop white space and never join pieces across it.
    Ids of frequent words are then remembered instead of computed again.

    ``pieces`` is for tokenizers that lower-case a word, cut it by this pattern and write each
    piece in byte-level characters. Words of Latin letters, digits and signs then go to the
    tokenizer's model piece by piece, which spares them its slower normalizer and splitter.
    """

    tokenizer_json: str
    end_id: int
    by_word: bool = False
    pieces: str | None = None

    @staticmethod
    def from_file(path: str, end_id: int, by_word: bool = False, pieces: str | None = None) -> Encoding:
        with open(path, encoding="utf-8") as f:
            return Encoding(f.read(), end_id, by_word, pieces)


class _Remembered(dict):
    """Serialized ids by word or piece; one that is missing is encoded and kept.

    Entries are held in two generations of ``memory`` bytes. When the newer one is full the
    older one is dropped; words that were used since live on.
    """

    def __init__(self, encode: Callable[[bytes | str], bytes], memory: int):
        super().__init__()
        self.encode, self.memory, self.older, self.size = encode, memory, {}, 0

    def __missing__(self, word: bytes | str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        self.size += len(word) + len(ids) + ENTRY_BYTES
        if self.size > self.memory:
            self.older, self.size = dict(self), 0
            self.clear()
        self[word] = ids
        return ids


class Encoder:
    """Texts to serialized id arrays (little-endian, 2 bytes an id when the vocabulary fits)."""

    def __init__(self, encoding: Encoding):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
        import regex
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(encoding.tokenizer_json)
        highest = max(self.tokenizer.get_vocab_size(with_added_tokens=True), encoding.end_id + 1)
        self.kind = np.dtype("<u2" if highest <= 1 << 16 else "<u4")
        self.end = np.array([encoding.end_id], self.kind).tobytes()
        self.by_word = encoding.by_word
        self.words, self.signs = _Remembered(self._word, WORD_MEMORY), _Remembered(self._piece, SIGN_MEMORY)
        self.cut = None
        if encoding.pieces is not None:
            self.cut = regex.compile(encoding.pieces).findall
            special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
            self.plain = re.compile(f"(?!.*(?:{'|'.join(map(re.escape, special)) or '(?!)'})){_LATIN}").fullmatch
            self.serialized = [i.to_bytes(self.kind.itemsize, "little") for i in range(highest)]
            written = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
            self.written = {c: written(chr(c))[0][0] for c in (*range(0x21, 0x7F), *range(0xA1, 0x130))}
            self.model = self.tokenizer.model

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        if self.cut is None or not self.plain(text):
            return self._whole(text)
        lower = text.lower()
        if lower.isalpha():  # one piece, which other spellings of the word share
            return self._piece(text) if lower == text else self.words[lower.encode()]
        return b"".join([self.words[p.encode()] if p.isalpha() else self.signs[p] for p in self.cut(lower)])

    def _piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else piece.translate(self.written)
        return b"".join([self.serialized[t.id] for t in self.model.tokenize(letters)])

    def __call__(self, text: bytes) -> bytes:
        if not self.by_word:
            return self._whole(text.decode("utf-8")) + self.end
        return b"".join(map(self.words.__getitem__, text.split())) + self.end


_encoders: dict[int, Encoder] = {}


def _encoder(encoding: Encoding) -> Encoder:
    """One encoder per worker process: workers serve many tasks, and words stay remembered."""
    name = hash(encoding)
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = Encoder(encoding)
    return _encoders[name]


def _train_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary; too few samples to train on give their plain contents."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(data: bytes):
    import zstandard

    return zstandard.ZstdCompressionDict(data) if len(data) >= 8 else None


def write_tokens(docs: DataFrame, path: str, encoding: Encoding, key: str = "doc_id", text: str = "text",
                 sample: int = 2000, level: int = 3) -> None:
    """Encode every text of ``docs`` and write the files under ``path``, a new folder.

    NULL is an empty text: its document holds only the end id. Rows with equal keys stay next
    to each other, in the order of their texts. The dictionary is trained on about ``sample``
    documents picked by a hash of their keys.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(encoding)
    given = docs.select(F.col(key).alias("key"), text_bytes(text).alias("bytes"))

    def sampled():
        encoder = _encoder(shared.value)
        return lambda batch: {"ids": [encoder(t)[:DICTIONARY_BYTES] for t in batch.column("bytes").to_pylist()]}

    share = min(1.0, sample / max(docs.count(), 1))
    picked = given.where(F.pmod(F.xxhash64("key", F.lit("dictionary")), F.lit(1_000_003)) < share * 1_000_003)
    dictionary = _train_dictionary(sorted(r.ids for r in map_batches(picked, sampled, "ids binary").collect()))
    dictionary_hash = hashlib.sha256(dictionary).hexdigest()
    kind = Encoder(encoding).kind
    spark.createDataFrame([(dictionary_hash, bytearray(dictionary), kind.itemsize)],
                          "hash string, dictionary binary, id_bytes int").coalesce(1).write.parquet(f"{path}/dictionary")
    shared_dictionary = spark.sparkContext.broadcast(dictionary)

    key_type = given.schema["key"].dataType
    schema = T.StructType.fromDDL("part int, block int, keys array<int>, starts array<long>, counts array<int>, "
                                  "lengths array<int>, frames binary, dictionary_hash string")
    schema["keys"].dataType = T.ArrayType(key_type)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyspark.sql.pandas.types import to_arrow_schema

        encoder, arrow = _encoder(shared.value), to_arrow_schema(schema)
        compress = zstandard.ZstdCompressor(level=level, dict_data=_dictionary(shared_dictionary.value)).compress
        part, block, start, size = TaskContext.get().partitionId(), 0, 0, 0
        keys, starts, counts, frames = [], [], [], []

        def flush() -> pa.RecordBatch:
            row = [part, block, keys, starts, counts, [len(f) for f in frames], b"".join(frames), dictionary_hash]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, arrow, strict=True)], schema=arrow)

        for batch in batches:
            for k, t in zip(batch.column("key").to_pylist(), batch.column("bytes"), strict=True):
                ids = encoder(t.as_py())
                frame = compress(ids)
                keys.append(k)
                starts.append(start)
                counts.append(len(ids) // kind.itemsize)
                frames.append(frame)
                start += counts[-1]
                size += len(frame)
                if size >= BLOCK_BYTES:
                    yield flush()
                    keys, starts, counts, frames = [], [], [], []
                    block, size = block + 1, 0
        if keys:
            yield flush()

    ordered = given.repartitionByRange("key").sortWithinPartitions("key", "bytes")
    ordered.mapInArrow(blocks, schema).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Blocks with ``base``: the ids of all parts before theirs. The window sees a row per part."""
    from pyspark.sql import Window

    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    bases = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    return blocks.join(bases, "part")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, n_tokens) per document from the offset index alone, no frame is read."""
    rows = _placed_blocks(spark, path).select("base", F.explode(F.arrays_zip("keys", "starts", "counts")).alias("d"))
    return rows.select(F.col("d.keys").alias("key"), (F.col("base") + F.col("d.starts")).alias("start"),
                       F.col("d.counts").cast("long").alias("n_tokens"))


def _decoded(spark: SparkSession, path: str, blocks: DataFrame, column: str, kind: str,
             value: Callable[[np.ndarray], object]) -> DataFrame:
    """(key, start, n_tokens, ``column``): ``value`` of each document's decompressed ids."""
    stored = {r.hash: (bytes(r.dictionary), r.id_bytes) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    key_type = blocks.schema["keys"].dataType.elementType.simpleString()

    target = T.StructType.fromDDL(f"key {key_type}, start long, n_tokens long, {column} {kind}")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyspark.sql.pandas.types import to_arrow_schema

        _encoders.clear()  # the worker may have written the files; reading needs no words
        openers = {name: (zstandard.ZstdDecompressor(dict_data=_dictionary(d)).decompress, np.dtype(f"<u{size}"))
                   for name, (d, size) in stored.items()}
        arrow = to_arrow_schema(target)
        for batch in batches:
            for i in range(batch.num_rows):  # one block at a time, whatever the batch holds
                row = batch.slice(i, 1).to_pylist()[0]
                decompress, id_type = openers[row["dictionary_hash"]]
                frames, at, out = memoryview(row["frames"]), 0, []
                for k, start, length in zip(row["keys"], row["starts"], row["lengths"], strict=True):
                    ids = np.frombuffer(decompress(frames[at:at + length]), id_type)
                    at += length
                    out.append((k, row["base"] + start, len(ids), value(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*out, strict=True), arrow, strict=True)],
                                                 schema=arrow)

    return blocks.mapInArrow(decode, target)


def read_tokens(spark: SparkSession, path: str, keys: list | None = None) -> DataFrame:
    """(key, start, n_tokens, ids) of every document, or of the named ones only: then just the
    blocks that hold them are read."""
    blocks = _placed_blocks(spark, path)
    if keys is not None:
        wanted = F.array(*[F.lit(k) for k in keys]).cast(blocks.schema["keys"].dataType)
        blocks = blocks.where(F.arrays_overlap("keys", wanted))
    rows = _decoded(spark, path, blocks, "ids", "array<int>", lambda ids: ids.astype(np.int32))
    return rows if keys is None else rows.where(F.array_contains(wanted, F.col("key")))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, n_tokens, ids_crc32): checksum of the ids as little-endian 32-bit integers."""
    return _decoded(spark, path, _placed_blocks(spark, path), "ids_crc32", "long",
                    lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
