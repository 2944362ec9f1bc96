"""Hard negatives from embeddings: exact search in a tree of split points.

A node of the tree has several split points, and every vector belongs to the nearest one. For
each split point the node also keeps the range of distances to every sibling's vectors. The
points are chosen from a bounded sample; all vectors are placed, and the ranges cover them all.

What an anchor looks for is a window of scores (inner products), which is an annulus around
the anchor. By the triangle inequality a subtree can be left out when its range around any
split point doesn't reach into the annulus. The vectors of the leaves that remain are scored
exactly. Anchors are answered in blocks of bounded size, sent to all tasks.

Scores are sums of products of whole numbers and must fit into 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import map_batches, written

ANCHOR_BLOCK, SLICE, LEAF_ROWS = 4096, 256, 2048
NO_SCORE = np.iinfo(np.int64).min


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(np.float64), b.astype(np.float64)
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T), 0))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: as doubles where they hold every sum."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if most < 2**53 else a @ b.T


def _apart(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the vectors, far from each other."""
    picked, near = [0], _distances(vectors, vectors[:1])[:, 0]
    while len(picked) < n and near.max() > 0:
        picked.append(int(near.argmax()))
        near = np.minimum(near, _distances(vectors, vectors[picked[-1:]])[:, 0])
    return vectors[picked]


@dataclass
class SplitTree:
    """Two levels of split points. Node 0 is the root, node 1 + j lies below its point j.
    ``ranges[node][i, j]`` is the least and greatest distance from point i of the node to the
    vectors of its subtree j."""

    points: list[np.ndarray]
    ranges: list[np.ndarray]

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]:
        """Per vector its subtree on both levels; per node visited its rows and their distances."""
        top = _distances(vectors, self.points[0])
        first, second, seen = top.argmin(1), np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)), top)]
        for j in np.unique(first):
            rows = np.flatnonzero(first == j)
            inner = _distances(vectors[rows], self.points[1 + j])
            second[rows] = inner.argmin(1)
            seen.append((1 + int(j), rows, inner))
        return first, second, seen

    def reach(self, anchors: np.ndarray) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """Per leaf: the least and the greatest distance that each anchor can have to its vectors."""
        def bounds(node: int) -> tuple[np.ndarray, np.ndarray]:
            d, r = _distances(anchors, self.points[node])[:, :, None], self.ranges[node][None]
            return np.maximum(d - r[..., 1], r[..., 0] - d).max(1), (d + r[..., 1]).min(1)

        near, far = bounds(0)
        out = {}
        for j in range(len(self.points[0])):
            inner_near, inner_far = bounds(1 + j)
            for k in range(len(self.points[1 + j])):
                out[j, k] = np.maximum(near[:, j], inner_near[:, k]), np.minimum(far[:, j], inner_far[:, k])
        return out


def plant(rows: DataFrame, fanout: int = 12, sample: int = 4000) -> tuple[SplitTree, DataFrame]:
    """The tree over ``rows`` (id, label, vector) and a written table of its leaves: (first,
    second, ids, labels, vectors) with up to ``LEAF_ROWS`` vectors a row."""
    spark = rows.sparkSession
    total = rows.count()
    picked = rows.where(F.pmod(F.xxhash64("id", F.lit("split")), F.lit(1_000_003)) < min(1.0, sample / max(total, 1)) * 1_000_003)
    seen = np.array([r.vector for r in picked.orderBy("id").limit(2 * sample).collect()] or [rows.first().vector], np.int64)
    top = _apart(seen, fanout)
    owner = _distances(seen, top).argmin(1)
    points = [top, *(_apart(seen[owner == j], fanout) for j in range(len(top)))]
    shared = spark.sparkContext.broadcast(SplitTree(points, []))

    def make():
        tree = shared.value

        def step(batch: pa.RecordBatch) -> dict:
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            first, second, visited = tree.place(vectors)
            ranges: list[list] = [[] for _ in range(batch.num_rows)]
            found = []
            for node, at, distance in visited:
                child = first[at] if node == 0 else second[at]
                for j in np.unique(child):
                    d = distance[child == j]
                    found += [{"node": node, "i": i, "j": int(j), "low": low, "high": high}
                              for i, (low, high) in enumerate(zip(d.min(0), d.max(0), strict=True))]
            ranges[0] = found  # one row of a batch carries the ranges of all its rows
            return {c: batch.column(c) for c in ("id", "label", "vector")} | {"first": first, "second": second, "ranges": ranges}
        return step

    label = rows.schema["label"].dataType.simpleString()
    placed = written(map_batches(rows, make, f"id long, label {label}, vector array<long>, first int, second int, "
                                 "ranges array<struct<node: int, i: int, j: int, low: double, high: double>>"), "placed-vectors")
    spans = placed.select(F.explode("ranges").alias("r")).groupBy("r.node", "r.i", "r.j") \
        .agg(F.min("r.low").alias("low"), F.max("r.high").alias("high")).collect()
    # Rounding must not exclude a vector, so ranges are a little wider; an empty subtree has none.
    ranges = [np.broadcast_to(np.array([np.inf, -np.inf]), (len(p), len(p), 2)).copy() for p in points]
    for r in spans:
        ranges[r.node][r.i, r.j] = r.low * (1 - 1e-9) - 1e-3, r.high * (1 + 1e-9) + 1e-3
    order = ["first", "second", "id"]
    leaves = placed.drop("ranges").repartitionByRange(*order).sortWithinPartitions(*order)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = batch.column("first").to_numpy() * (1 << 20) + batch.column("second").to_numpy()
            edges = np.flatnonzero(np.concatenate([[True], leaf[1:] != leaf[:-1], [True]]))
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                for at in range(a, b, LEAF_ROWS):
                    part = batch.slice(at, min(LEAF_ROWS, b - at))
                    columns = [part.column("first").slice(0, 1), part.column("second").slice(0, 1)]
                    for values in (part.column("id"), part.column("label"), part.column("vector").flatten()):
                        columns.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
                    yield pa.RecordBatch.from_arrays(columns, ["first", "second", "ids", "labels", "vectors"])

    held = leaves.mapInArrow(gather, f"first int, second int, ids array<long>, labels array<{label}>, vectors array<long>")
    return SplitTree(points, ranges), written(held, "leaves")


@dataclass
class _Wanted:
    """Windows of scores: per row the anchor's place in the block, the window, and whether its
    label must be the anchor's own or another one."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool


def _search(leaves: DataFrame, tree: SplitTree, wanted: _Wanted, k: int) -> DataFrame:
    """(window, id, score): the ``k`` highest scores within each window, equal ones by id."""
    shared = leaves.sparkSession.sparkContext.broadcast((tree, wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, w = shared.value
        reach, best = tree.reach(w.vectors), np.zeros((3, 0), np.int64)  # window, score, id
        low = w.low.copy()
        own = (w.vectors.astype(np.float64) ** 2).sum(1)
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels, flat = (batch.column(c)[i].values.to_numpy() for c in ("ids", "labels", "vectors"))
                vectors = flat.reshape(len(ids), -1)
                norms = (vectors.astype(np.float64) ** 2).sum(1)
                near, far = reach[batch.column("first")[i].as_py(), batch.column("second")[i].as_py()]
                # A score s means a squared distance of own + norm - 2 s.
                outer = np.sqrt(np.maximum(own[w.anchor] + norms.max() - 2.0 * low, 0)) + 1e-3
                inner = np.sqrt(np.maximum(own[w.anchor] + norms.min() - 2.0 * w.high, 0)) - 1e-3
                live = np.flatnonzero((near[w.anchor] <= outer) & (far[w.anchor] >= inner))
                for a in range(0, len(live), SLICE):
                    windows = live[a:a + SLICE]
                    anchors, row = np.unique(w.anchor[windows], return_inverse=True)
                    score = _products(w.vectors[anchors], vectors)
                    fits = (labels[None, :] == w.labels[anchors, None]) == w.same_label
                    fits &= ids[None, :] != w.ids[anchors, None]
                    score = score[row]
                    at, found = np.nonzero(fits[row] & (score >= low[windows, None]) & (score <= w.high[windows, None]))
                    if not len(at):
                        continue
                    rows = np.concatenate([best, np.stack([windows[at], score[at, found], ids[found]])], axis=1)
                    rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
                    place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
                    best, last = rows[:, place < k], rows[:, place == k - 1]
                    low[last[0]] = np.maximum(low[last[0]], last[1])
        if best.shape[1]:
            yield pa.RecordBatch.from_arrays([pa.array(r, pa.int64()) for r in best], ["window", "score", "id"])

    found = leaves.mapInArrow(run, "window long, score long, id long")
    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80,
         **tree) -> DataFrame:
    """Per anchor and positive the hardest negatives: (anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score).

    ``rows`` are (id, label, vector) with whole-number ids and vectors of whole numbers, all of
    one length; ``anchors`` are some of them. An anchor's positives are the ``positives`` other
    rows of its label with the highest scores; negatives have another label and a score between
    ``least_percent`` percent of the positive's and the positive's own. Equal scores go by id.

    Rows with a NULL are left out. Of rows that share an id the one with the least label and
    vector counts. Vectors shorter than the longest are filled up with zeros.
    """
    spark = rows.sparkSession
    whole = "id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)"
    one = written(rows.select(F.col("id").cast("long"), "label", F.col("vector").cast("array<long>")).where(whole)
                  .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*"), "vectors")
    length = one.agg(F.max(F.size("vector"))).first()[0]
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not length:
        return spark.createDataFrame([], result)
    padded = one.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("vector"))))
    split, leaves = plant(padded, **tree)
    asked = written(padded.join(anchors.select(F.col("id").cast("long")).distinct(), "id"), "anchors")
    blocks = math.ceil(asked.count() / ANCHOR_BLOCK)
    answers = spark.createDataFrame([], result)
    for block in range(blocks):
        mine = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").collect()
        if not mine:
            continue
        ids, labels = np.array([r.id for r in mine], np.int64), np.array([r.label for r in mine])
        vectors = np.array([r.vector for r in mine], np.int64)
        everything = np.full(len(ids), NO_SCORE + 1), np.full(len(ids), np.iinfo(np.int64).max)
        best = sorted(_search(leaves, split, _Wanted(ids, labels, vectors, np.arange(len(ids)), *everything, True), positives)
                      .collect(), key=lambda r: (r.window, r["rank"]))
        anchor, score = np.array([r.window for r in best], np.int64), np.array([r.score for r in best], np.int64)
        # least_percent * p <= 100 * n <= 100 * p in whole numbers; nothing fits below 0.
        low = -((-least_percent * score) // 100)
        found = _search(leaves, split, _Wanted(ids, labels, vectors, anchor, low, score, False), negatives)
        named = spark.createDataFrame([(i, int(ids[r.window]), r.id, r.score) for i, r in enumerate(best)],
                                      "window long, anchor_id long, positive_id long, positive_score long")
        answers = answers.union(found.join(F.broadcast(named), "window").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")))
    return answers
