"""Near-duplicate documents: an exact Jaccard join on word n-grams.

If two sets of tokens have a Jaccard similarity of at least t, then under any global order of
the tokens they share one among the first n - ceil(t * n) + 1 of each (the prefix). The join
applies this under several orders at once:

* The first order puts common tokens last, those that many texts have in their prefix, and is
  else a hash. Its prefixes are the postings from which candidates come.
* The other orders are independent hashes. A prefix that is d - 1 tokens longer must share d
  tokens, by the same argument. A pair of candidates goes on only if it passes this under
  every order, which removes nearly all pairs that merely share common phrases.

Texts with equal sets are one node throughout, so exact copies cost one text. Posting lists
that are still long belong to large groups of near copies. Their texts are not paired off:
they join one family, and families are verified in blocks, where a task compares at most two blocks of
texts by matrix products and returns only the links that hold the blocks together.

Tokens are 64-bit hashes. Every link is decided on the whole sets of both texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .frames import join_to_texts, map_batches, text_bytes, written
from .textarrays import LOWER, WHITE, chunks, mix, pieces, windows

_OTHER_ORDERS = (np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F))


def _token_sets(column: pa.Array, words: int):
    """The sorted distinct n-grams of each text, lower-cased A-Z."""
    for chunk in chunks(column):
        found = pieces(chunk, WHITE, LOWER[chunk.data])
        grams, at = windows(found, words, whole_if_short=True)
        edges = np.searchsorted(at, found.first)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield np.unique(grams[a:b])


def _prefix_length(n: int, percent: int) -> int:
    return n - -(-n * percent // 100) + 1 if n else 0


def _common_tokens(given: DataFrame, words: int, percent: int, texts: int, most: int) -> np.ndarray:
    """Tokens that more than ``texts`` texts have near the start of the hash order, sorted.

    Should there be more than ``most``, the bound of the broadcast, only the most frequent
    ones are returned. The order stays the same for all texts, so no link is lost by that.
    """

    def make():
        def step(batch: pa.RecordBatch) -> dict:
            firsts = [s[: (p := _prefix_length(len(s), percent)) + p // 4 + 8] for s in _token_sets(batch.column("bytes"), words)]
            token, n = np.unique(np.concatenate(firsts), return_counts=True)
            return {"token": token.view(np.int64), "n": n}
        return step

    counts = written(map_batches(given.select("bytes"), make, "token long, n long").groupBy("token")
                     .agg(F.sum("n").alias("n")).where(F.col("n") > texts), "common-tokens")
    levels = counts.groupBy(F.floor(F.log2("n")).alias("level")).agg(F.count(F.lit(1)).alias("tokens")).collect()
    least, total = 0, 0
    for row in sorted(levels, key=lambda r: -r.level):
        total += row.tokens
        if total > most:
            least = 2 ** (row.level + 1)
            break
    tokens = [r.token for r in counts.where(F.col("n") >= least).select("token").toLocalIterator()]
    return np.sort(np.array(tokens, np.int64).view(np.uint64))


def _signatures(given: DataFrame, common: np.ndarray, words: int, percent: int) -> DataFrame:
    """(key, row, n, node, prefix, others): ``node`` identifies the set, ``prefix`` holds the first
    tokens of the first order. Each entry of ``others`` has the longer prefix under another
    order, cut to 32 bits, and how many of them a linked text must share; tokens that the cut
    made equal lower that number."""
    shared = given.sparkSession.sparkContext.broadcast(common)

    def is_common(tokens: np.ndarray, known: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
        return known[at] == tokens if len(known) else np.zeros(len(tokens), bool)

    def make():
        known = shared.value

        def step(batch: pa.RecordBatch) -> dict:
            out: dict[str, list] = {"n": [], "node": [], "prefix": [], "others": []}
            for tokens in _token_sets(batch.column("bytes"), words):
                n = len(tokens)
                p = _prefix_length(n, percent)
                prefix = tokens[:p]
                if is_common(prefix, known).any():
                    last = is_common(tokens, known)
                    prefix = np.concatenate([tokens[~last][:p], tokens[last][: max(0, p - int((~last).sum()))]])
                depth = min(p // 2 + 1, n - p + 1)  # linked texts share at least n - p + 1
                length = min(n, p + depth - 1)
                others = [np.unique(np.partition(mix(tokens ^ o), length - 1)[:length] >> np.uint64(32)) if n else tokens
                          for o in _OTHER_ORDERS]
                whole = mix(np.array([tokens.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(tokens), initial=0), n], np.uint64))
                out["n"].append(n)
                out["node"].append(int(mix(whole[:1] ^ (whole[1:2] << np.uint64(1)) ^ (whole[2:] >> np.uint64(1))).view(np.int64)[0]))
                out["prefix"].append(prefix.view(np.int64))
                out["others"].append([{"tokens": o.astype(np.uint32).view(np.int32), "shared": depth - length + len(o)} for o in others])
            return {"key": batch.column("key"), "row": batch.column("row")} | out
        return step

    kind = given.schema["key"].dataType.simpleString()
    return map_batches(given, make, f"key {kind}, row long, n long, node long, prefix array<long>, others array<struct<tokens: array<int>, shared: int>>")


def _candidates(nodes: DataFrame, percent: int, crowd: int) -> tuple[DataFrame, DataFrame]:
    """Pairs of nodes whose prefixes meet under every order, and for each token that is still
    crowded its nodes tied to their smallest."""
    postings = nodes.select("node", "n", F.explode("prefix").alias("token"))
    counts = postings.groupBy("token").agg(F.count(F.lit(1)).alias("texts"), F.min("node").alias("least")).where("texts > 1")
    shared = written(postings.join(counts, "token"), "shared-postings")
    short = shared.where(F.col("texts") <= crowd)
    a, b = short.select("token", F.col("node").alias("a"), F.col("n").alias("n_a")), \
        short.select("token", F.col("node").alias("b"), F.col("n").alias("n_b"))
    near_size = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    pairs = a.join(b, "token").where((F.col("a") < F.col("b")) & near_size).select("a", "b").distinct()
    orders = nodes.select("node", "others")
    checked = pairs.join(orders.select(F.col("node").alias("a"), F.col("others").alias("o_a")), "a") \
        .join(orders.select(F.col("node").alias("b"), F.col("others").alias("o_b")), "b")
    for k in range(len(_OTHER_ORDERS)):
        x, y = F.col("o_a")[k], F.col("o_b")[k]
        checked = checked.where(F.size(F.array_intersect(x["tokens"], y["tokens"])) >= F.least(x["shared"], y["shared"]))
    stars = shared.where((F.col("texts") > crowd) & (F.col("node") != F.col("least")))
    return checked.select("a", "b"), stars.select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()


def _links_within(tokens: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among some sets: (set, earlier set it is tied to)."""
    sizes = np.array([len(t) for t in tokens])
    _, name, count = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(tokens)), sizes)
    kept = count[name] > 1
    columns = (np.cumsum(count > 1) - 1)[name[kept]]
    order = np.argsort(columns, kind="stable")
    columns, owner = columns[order], owner[kept][order]
    shared = np.zeros((len(tokens), len(tokens)), np.int64)
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
        a, b = np.searchsorted(columns, [first, first + 4096])
        part = np.zeros((len(tokens), 4096), np.float32)
        part[owner[a:b], columns[a:b] - first] = 1
        shared += (part @ part.T).astype(np.int64)  # each part is exact; a 32-bit float's sum would not be
    linked = shared * 100 >= (sizes[:, None] + sizes[None, :] - shared) * percent
    left, forest = np.ones(len(tokens), bool), []
    for seed in range(len(tokens)):
        stack = [seed] if left[seed] else []
        left[seed] = False
        while stack:
            near = np.flatnonzero(linked[stack.pop()] & left)
            left[near] = False
            forest += [(int(k), seed) for k in near]
            stack += near.tolist()
    return forest


def _row(key: str, text: str) -> Column:
    """Tells rows apart whose keys are equal or NULL."""
    return F.xxhash64(F.col(key), text_bytes(text))


def _rooted(docs: DataFrame, key: str, text: str, words: int = 5, percent: int = 80, common_texts: int = 8,
            crowd: int = 50, most_common: int = 1_000_000, block: int = 400) -> DataFrame:
    """(key, row, n, node, root) per row of ``docs``: linked texts have the same root."""
    given = docs.select(F.col(key).alias("key"), _row(key, text).alias("row"), text_bytes(text).alias("bytes"))
    common = _common_tokens(given, words, percent, common_texts, most_common)
    signatures = written(_signatures(given, common, words, percent), "signatures")
    members = signatures.select("key", "row", "n", "node")
    nodes = written(signatures.where("n > 0").dropDuplicates(["node"]), "distinct-sets")
    pairs, stars = _candidates(nodes, percent, crowd)
    families = written(connected_components(pairs.union(stars)), "families")

    # The texts of a family are read again: one text per set.
    sizes = families.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    blocks = F.ceil(F.col("size") / block).cast("int")
    placed = written(families.join(sizes, "root").join(nodes.select("node", "row"), "node")
                     .select("row", "node", F.col("root").alias("family"), blocks.alias("blocks")), "family-texts")
    groups = max(1, placed.count() // 1000)
    again = join_to_texts(given, placed, "row")

    def make():
        def step(batch: pa.RecordBatch) -> dict:
            sets = [t.view(np.int64) for t in _token_sets(batch.column("bytes"), words)]
            return {c: batch.column(c) for c in ("node", "family", "blocks")} | {"tokens": sets}
        return step

    sets = map_batches(again, make, "node long, family long, blocks int, tokens array<long>").dropDuplicates(["node"])
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = sets.withColumn("own", own).withColumn("other", other).select(
        "node", "family", "tokens", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        # Small families share a task's group; of larger ones each pair of blocks is a group.
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(groups)))
        .otherwise(F.xxhash64("family", F.least("own", "other"), F.greatest("own", "other"))).alias("group"))

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, part in rows.groupby(["family", "i", "j"], sort=False):
            node = part["node"].to_numpy()
            links += [(node[x], node[y]) for x, y in _links_within(part["tokens"].tolist(), percent)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    links = dealt.groupBy("group").applyInPandas(verify, "a long, b long")
    roots = written(connected_components(links), "components")
    return members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest key that is reachable over links, its own included.

    Two texts are linked when their sets of ``words``-word shingles have a Jaccard similarity
    of ``percent`` or more. A text of fewer words is one shingle. A text without words, NULL
    included, is linked with nothing.
    """
    rooted = _rooted(docs, key, text, **options)
    least = rooted.where("n > 0").groupBy("root").agg(F.min("key").alias("component_id"))
    return rooted.join(least, "root", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))


def one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with the smallest key of each group of near duplicates; rows without words stay.

    Rows equal in key and text stay or go together.
    """
    rooted = _rooted(docs, key, text, **options).where("n > 0")
    first = rooted.groupBy("root").agg(F.min(F.struct(F.col("key").isNull(), "key", "row")).alias("first"))
    gone = written(rooted.join(first, "root").where(F.col("row") != F.col("first.row"))
                   .select(F.col("row").alias("__row")).distinct(), "near-duplicates")
    return join_to_texts(docs.withColumn("__row", _row(key, text)), gone, "__row", "left_anti").select(*docs.columns)
