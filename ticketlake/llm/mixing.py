"""Mix sources to target sizes by hash thresholds, without sorting documents.

Every source has a budget of words. Whole passes over a source are taken first; what is left
of the budget is filled by the documents whose hash lies below a threshold. The threshold is
found from histograms: words are summed by source and hash bucket, the bucket in which the
running sum passes the budget is refined by the next bits of the hash, and so on. Only the
rows of that one bucket are read again on each level, and no row is ever sorted.

The document on the boundary is taken when that brings the source nearer to its budget, so
the words taken miss the target by at most half of that document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import written

LEVELS = 4
LEVEL_BITS = 12


def count_words(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _hash(key: str) -> Column:
    """48 well-mixed bits of the document's key; repeated keys share them."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(key)), 64 - LEVELS * LEVEL_BITS)


def source_targets(sizes: DataFrame, source: str = "source", size: str = "size", weights: Sequence[float] = (5, 2, 1),
                   budget_share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``.

    Sources in the order of their names (NULL last) get the ``weights`` in turn and share
    ``budget_share`` of all words. A target stops at ``most_repeats`` times its source's size
    and the excess is dealt again by weight, which comes down to one level: every target is
    the lesser of its cap and level * weight. The windows here see one row per source.
    """
    by_source = sizes.groupBy(source).agg(F.sum(size).alias("source_size"))
    order = Window.orderBy(F.col(source).asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    weighed = by_source.withColumn("__weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int"))) \
        .withColumn("__cap", F.col("source_size") * F.lit(float(most_repeats)))
    fill = Window.orderBy(F.col("__cap") / F.col("__weight"), F.col(source).asc_nulls_last())
    everything = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full_before = F.coalesce(F.sum("__cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("__weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighed.withColumn("__level", (F.sum("source_size").over(everything) * budget_share - full_before) / weight_left)
    reached = F.when(F.col("__level") * F.col("__weight") <= F.col("__cap"), F.col("__level"))
    return levelled.withColumn("__level", F.first(reached, ignorenulls=True).over(everything)) \
        .select(source, "source_size", F.least(
            F.col("__cap"), F.coalesce(F.col("__level") * F.col("__weight"), F.col("__cap"))).alias("target"))


def thresholds(sizes: DataFrame, targets: DataFrame, key: str = "doc_id", source: str = "source",
               size: str = "size") -> DataFrame:
    """``targets`` with ``passes`` (whole passes over the source) and ``threshold``: documents
    whose hash is below it are taken once more."""
    passes = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    state = targets.withColumn("passes", passes.cast("long")) \
        .withColumn("left", F.col("target") - F.col("passes") * F.col("source_size")) \
        .withColumn("prefix", F.lit(0).cast("long"))
    state = written(state.coalesce(1), "mix-targets")
    rows = sizes.select(F.col(source), F.col(size), _hash(key).alias("__hash"))
    for level in range(LEVELS):
        below = (LEVELS - 1 - level) * LEVEL_BITS
        bucket = F.shiftrightunsigned(F.col("__hash"), below)
        inside = rows.alias("r").join(state.alias("s"), F.col(f"r.{source}").eqNullSafe(F.col(f"s.{source}"))
                                      & (F.shiftrightunsigned("__hash", below + LEVEL_BITS) == F.col("prefix")))
        counted = inside.groupBy(F.col(f"s.{source}").alias(source), bucket.alias("bucket")).agg(
            F.sum(size).alias("words"), F.first("left").alias("left"))
        running = F.sum("words").over(Window.partitionBy(source).orderBy("bucket"))
        boundary = counted.withColumn("after", running).where(F.col("after") > F.col("left")) \
            .groupBy(source).agg(F.min(F.struct("bucket", "after", "words")).alias("b"))
        found = state.alias("s").join(boundary.alias("f"), F.col(f"s.{source}").eqNullSafe(F.col(f"f.{source}")), "left")
        # A source whose budget no bucket passes takes all its documents: prefix 2**bits.
        state = written(found.select(
            F.col(f"s.{source}").alias(source), "source_size", "target", "passes",
            F.coalesce(F.col("left") - (F.col("b.after") - F.col("b.words")), F.col("left")).alias("left"),
            F.coalesce(F.col("b.bucket"), F.shiftleft(F.col("prefix") + 1, LEVEL_BITS)).alias("prefix"),
            F.coalesce(F.col("b.words"), F.lit(0)).alias("words")).coalesce(1), "mix-level")
    nearer = (F.col("words") - F.col("left") < F.col("left")).cast("long")
    return state.select(source, "source_size", "target", "passes", (F.col("prefix") + nearer).alias("threshold"))


def with_copies(docs: DataFrame, chosen: DataFrame, key: str = "doc_id", source: str = "source",
                names: tuple[str, str, str] = ("source_size", "target", "copies")) -> DataFrame:
    """``docs`` with its source's size and target and how often the mix takes each row, in
    columns called ``names`` (columns of these names are replaced).

    ``chosen`` comes from ``thresholds``: a written table with a row per source, which Spark
    broadcasts when its size allows.
    """
    left = docs.drop(*names)
    about = chosen.select(*[F.col(c).alias(f"__{i}") for i, c in enumerate([source, "source_size", "target", "passes", "threshold"])])
    joined = left.join(about, F.col(f"`{source}`").eqNullSafe(F.col("__0")), "left")
    # A text without words costs nothing, but is taken no more often than its source allows.
    most = F.coalesce(F.ceil(F.try_divide(F.col("__2"), F.col("__1"))), F.lit(1))
    copies = F.least(F.col("__3") + (_hash(key) < F.col("__4")).cast("long"), most)
    return joined.select(*[F.col(f"`{c}`") for c in left.columns],
                         *[c.alias(n) for c, n in zip((F.col("__1"), F.col("__2"), copies), names, strict=True)])


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **shares) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, with its own columns.

    NULL is a source of its own; texts without words count 0 and go by their hash alone.
    """
    sizes = written(docs.select(key, source, count_words(text).alias("__size")), "mix-sizes")
    chosen = thresholds(sizes, source_targets(sizes, source, "__size", **shares), key, source, "__size")
    taken = with_copies(docs, chosen, key, source, ("__source_size", "__target", "__copies")).where(F.col("__copies") > 0)
    return taken.withColumn("__copies", F.explode(F.sequence(F.lit(1).cast("long"), "__copies"))).select(*docs.columns)
