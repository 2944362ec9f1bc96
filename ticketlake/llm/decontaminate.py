"""Find benchmark passages in documents through a positional inverted index.

The index is a stored table of postings (document, position, term) of the terms that locate
benchmark items: the two rarest words of every window of ``window`` consecutive item words, by
their counts over the whole corpus. Moving each posting back by the term's offset in its item
turns a passage into several postings with one and the same start, so the lists of the rare
terms are intersected by grouping on (document, item, start). Only the documents left are read
again, to compare every window word by word and mark the words it hits.

Passages with words changed, left out or put in are found from the same postings: their
starts differ by a few positions only, so they meet in one band of starts.

Words are ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+`` after lower-casing A-Z. An item with fewer
words than the window, but not none, is a single window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import join_to_texts, written

# Everything that is neither an ASCII letter or digit nor beyond ASCII separates words.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text in order, in their own case; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, _CAPITALS, _SMALL)


def _items(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """(id, words, item, length of a window) of the items that have words; ``item`` is a hash that
    tells texts with equal or NULL ids apart."""
    return benchmark.select(F.col(item).alias("id"), words(lower_ascii(F.col(text))).alias("item_words")) \
        .where(F.size("item_words") > 0).distinct() \
        .withColumn("item", F.xxhash64("id", "item_words")).withColumn("span", F.least(F.size("item_words"), F.lit(window)))


def _postings(docs: DataFrame, row: Column, text: str, terms: DataFrame) -> DataFrame:
    """(row, position, term) of the corpus words found in ``terms``, which is a small written
    table. ``lower`` also folds letters beyond ASCII; both sides use it, and the comparison
    of whole windows decides."""
    return docs.select(row.alias("row"), F.posexplode(words(F.col(text))).alias("position", "term")) \
        .withColumn("term", F.lower("term")).join(terms, "term")


@dataclass(frozen=True)
class PassageIndex:
    """Written tables that locate benchmark items in one corpus.

    ``items``: id, item_words, item (a hash of both), span (words in a window).
    ``anchors``: term and its ``uses``, the places (item, offset, needed, length, of) where it
    is among the rarest of a window; ``of`` counts the anchors of the item, ``length`` its words.
    ``postings``: row (a hash of key and text), position and term of every anchor in the corpus.
    """

    items: DataFrame
    anchors: DataFrame
    postings: DataFrame

    def aligned(self) -> DataFrame:
        """Every posting at every use of its term, with the ``start`` its item would have."""
        return self.postings.join(self.anchors, "term").select("row", "position", F.explode("uses").alias("use")) \
            .select("row", "position", "use.*", (F.col("position") - F.col("use.offset")).alias("start"))


def index_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text", window: int = 13) -> PassageIndex:
    """Choose the anchor terms of all benchmark items and store their postings in ``docs``.

    NULL and empty texts have no postings. Rows with equal key and text count as one.
    """
    row = F.xxhash64(F.col(key), F.col(text))
    items = written(_items(benchmark, item, item_text, window), "bench-items")
    item_terms = items.select("item", "span", F.posexplode("item_words").alias("offset", "word")) \
        .withColumn("term", F.lower("word"))
    terms = written(item_terms.select("term").distinct().coalesce(1), "bench-terms")
    counts = docs.select(F.explode(words(F.col(text))).alias("term")).select(F.lower("term").alias("term")) \
        .join(terms, "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    ranked = item_terms.join(written(counts.coalesce(1), "bench-counts"), "term", "left") \
        .withColumn("n", F.coalesce("n", F.lit(0)))
    # Every window holding an offset starts at most span - 1 words before it.
    starts = F.sequence(F.greatest(F.lit(0), F.col("offset") - F.col("span") + 1), F.col("offset"))
    last = items.select("item", (F.size("item_words") - F.col("span")).alias("last"))
    placed = ranked.withColumn("start", F.explode(starts)).join(last, "item").where(F.col("start") <= F.col("last"))
    rarest = Window.partitionBy("item", "start").orderBy("n", "offset")
    anchors = placed.withColumn("place", F.row_number().over(rarest)).where(F.col("place") <= 2) \
        .select("term", "item", "offset", F.least(F.col("span"), F.lit(2)).alias("needed")).distinct()
    anchors = anchors.join(anchors.groupBy("item").agg(F.count(F.lit(1)).alias("of")), "item") \
        .join(items.select("item", F.size("item_words").alias("length")), "item")
    anchors = written(anchors.groupBy("term").agg(F.collect_list(F.struct("item", "offset", "needed", "length", "of")).alias("uses")).coalesce(1),
                      "bench-anchors")
    postings = _postings(docs, row, text, anchors.select("term")).select("row", "position", "term")
    return PassageIndex(items, anchors, written(postings, "bench-postings"))


def phrase_matches(docs: DataFrame, index: PassageIndex, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` that holds a whole window: ``key``, ``row`` (a hash of key and
    text, which tells rows with equal keys apart), ``n_hit`` (words inside windows) and
    ``items`` (ids of the items found, in no order)."""
    row, items = F.xxhash64(F.col(key), F.col(text)), index.items
    aligned = index.aligned().groupBy("row", "item", "start") \
        .agg(F.count(F.lit(1)).alias("n"), F.max("needed").alias("needed")).where(F.col("n") >= F.col("needed"))
    found = written(aligned.groupBy("row").agg(F.collect_list(F.struct("item", "start")).alias("places")), "bench-places")
    placed_items = found.select("row", F.explode("places").alias("p")).select("row", "p.item", "p.start") \
        .join(items, "item").groupBy("row").agg(F.collect_list(F.struct("id", "start", "span", "item_words")).alias("places"))

    read_again = docs.select(F.col(key), row.alias("row"), F.col(text).alias("__text")).join(placed_items, "row") \
        .select(key, "row", "places", words(lower_ascii(F.col("__text"))).alias("w"))

    def windows_found(p: Column) -> Column:
        """Starts in the document of the item windows that match word by word."""
        offsets = F.sequence(F.lit(0), F.size(p["item_words"]) - p["span"])
        matches = F.filter(offsets, lambda o: (p["start"] + o >= 0) & (
            F.slice(F.col("w"), F.greatest(p["start"] + o, F.lit(0)) + 1, p["span"]) == F.slice(p["item_words"], o + 1, p["span"])))
        return F.transform(matches, lambda o: F.struct((p["start"] + o).alias("start"), p["span"].alias("span"), p["id"].alias("item")))

    hits = read_again.withColumn("hits", F.flatten(F.transform("places", windows_found))).where(F.size("hits") > 0)
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["span"] - 1))))
    return hits.select(key, "row", F.size(covered).cast("long").alias("n_hit"),
                       F.array_distinct(F.transform("hits", lambda h: h["item"])).alias("items"))


def proximity_matches(docs: DataFrame, index: PassageIndex, key: str = "doc_id", text: str = "text",
                      slack: int = 4, percent: int = 80) -> DataFrame:
    """Items that lie in a text nearly word for word: ``row``, ``id`` of the item, and ``start`` and
    ``shared`` (percent of the item's different words) of its best place there.

    At least half of an item's anchors must keep their order and distances, give or take ``slack``
    positions, and ``percent`` of its different words must lie in a stretch that is ``slack`` words
    longer at both ends than the item. Exact copies of whole items are found, too.
    """
    # Starts at most ``slack`` apart share one of two neighbouring bands.
    band = F.floor(F.col("start") / slack)
    bands = index.aligned().withColumn("band", F.explode(F.array(band, band + 1))).groupBy("row", "item", "band").agg(
        F.size(F.collect_set("offset")).alias("n"), F.min("start").alias("first"), F.max("start").alias("last"),
        F.max("of").alias("of"), F.max("length").alias("length"))
    likely = bands.where((F.col("n") >= F.least("of", F.lit(2))) & (2 * F.col("n") >= F.col("of"))) \
        .select("row", F.struct("item", "first", "last", "length").alias("place")).distinct()
    found = written(likely.groupBy("row").agg(F.collect_list("place").alias("places")), "bench-near")

    marked = docs.select(F.xxhash64(F.col(key), F.col(text)).alias("row"), F.col(text).alias("__text"))
    read_again = join_to_texts(marked, found, "row").select("row", "places", words(lower_ascii(F.col("__text"))).alias("w"))

    def stretch(p: Column) -> Column:
        """The words around a place: all that travels on of the text."""
        begin = F.greatest(p["first"] - slack, F.lit(0))
        end = p["last"] + p["length"] + slack
        return F.struct(p["item"].alias("item"), p["first"].alias("start"),
                        F.array_distinct(F.slice("w", (begin + 1).cast("int"), (end - begin).cast("int"))).alias("near"))

    stretches = read_again.select("row", F.explode(F.transform("places", stretch)).alias("p")).select("row", "p.*")
    different = index.items.select("item", "id", F.array_distinct("item_words").alias("different"))
    shared = F.floor(F.size(F.array_intersect("different", "near")) * 100 / F.size("different")).cast("int")
    return stretches.join(different, "item").select("row", "item", "id", "start", shared.alias("shared")) \
        .where(F.col("shared") >= percent).groupBy("row", "item") \
        .agg(F.max_by(F.struct("id", "start", "shared"), F.struct("shared", -F.col("start"))).alias("best")) \
        .select("row", "best.*")


def mark(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", near: bool = False,
         **options) -> DataFrame:
    """Per row of ``docs``: ``key``, ``row``, ``n_words``, ``n_hit``, ``items`` and
    ``contaminated``: a twentieth of the words or more lie inside benchmark windows. NULL and
    empty texts have no words and are clean. With ``near``, ``near_items`` lists the items that lie
    in the text nearly word for word; they don't change the verdict."""
    index = index_passages(docs, benchmark, key, text, **options)
    sized = docs.select(key, F.xxhash64(F.col(key), F.col(text)).alias("row"),
                        F.size(words(F.col(text))).cast("long").alias("n_words"))
    found = written(phrase_matches(docs, index, key, text), "bench-found").drop(key).dropDuplicates(["row"])
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    extra = []
    if near:
        alike = proximity_matches(docs, index, key, text).groupBy("row").agg(F.collect_list(F.struct("id")).alias("near"))
        sized = sized.join(written(alike, "bench-alike"), "row", "left")
        extra = [F.transform("near", lambda n: n["id"]).alias("near_items")]
    return sized.join(found, "row", "left").select(
        key, "row", "n_words", n_hit.alias("n_hit"), "items",
        ((n_hit > 0) & (n_hit * 20 >= F.col("n_words"))).alias("contaminated"), *extra)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their own columns."""
    judged = mark(docs, benchmark, key, text, **options).where("contaminated").select("row").distinct()
    marked = docs.withColumn("__row", F.xxhash64(F.col(key), F.col(text)))
    bad = written(judged.withColumnRenamed("row", "__row"), "bench-contaminated")
    return join_to_texts(marked, bad, "__row", "left_anti").select(*docs.columns)
