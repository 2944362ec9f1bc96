"""Remove repeated runs of lines with a suffix array over line ids.

The corpus is one long sequence of lines that have a word. A suffix array sorts the suffixes
of that sequence; suffixes that start with the same lines form an interval of it, and the
length of the common start is the interval's longest common prefix. The array is built by
prefix doubling: the rank of a suffix by its first 2**k lines and the rank of the suffix 2**k
lines further on give its rank by 2**(k+1) lines. Lines that occur once can't be part of a
repeated run, so only repeated lines are ranked, and each doubling keeps only the suffixes
that still share their interval with another one.

A run is removed from where it occurs again when it has at least ``min_words`` words. It is
enough to look at the shortest such runs that start or end at each line: every longer
repeated run is covered by them. Two overlapping blocks of 2**k lines identify a run of up to
2**(k+1) lines, so the doubling ends at the longest of these shortest runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import join_to_texts, written

_RANGE_BITS = 10


def _lines(docs: DataFrame, key: str, text: str, min_words: int) -> DataFrame:
    """A row per line with a word: (row, doc, at, line, position, to, back).

    ``at`` numbers the lines with a word, ``position`` all lines. ``to`` is the length of the
    shortest run of ``min_words`` words that starts at the line, ``back`` of the one that
    ends there (NULL when the text has too few words on that side).
    """
    word = r"[^\x20\x09-\x0D]+"
    split = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"),
                        lambda line, i: F.struct(i.alias("position"), F.xxhash64(line).alias("line"),
                                                 F.regexp_count(line, F.lit(word)).alias("words")))
    given = docs.select(F.xxhash64(F.col(key), F.col(text)).alias("row"), F.col(key).alias("doc"),
                        F.filter(split, lambda x: x["words"] > 0).alias("lines")).dropDuplicates(["row"])

    def shortest(part: Column) -> Column:
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines"))
        end = F.aggregate(part, start, lambda a, x: F.when(a["words"] >= min_words, a).otherwise(
            F.struct((a["words"] + x["words"]).alias("words"), (a["lines"] + 1).alias("lines"))))
        return F.when(end["words"] >= min_words, end["lines"])

    # Each line has a word, so a run of min_words words has at most min_words lines.
    measured = F.transform("lines", lambda x, i: F.struct(
        x["position"].alias("position"), x["line"].alias("line"),
        shortest(F.slice(F.col("lines"), i + 1, min_words)).alias("to"),
        shortest(F.reverse(F.slice(F.col("lines"), F.greatest(i + 2 - min_words, F.lit(1)),
                                   F.least(i + 1, F.lit(min_words))))).alias("back")))
    return given.select("row", "doc", F.posexplode(measured).alias("at", "l")).select("row", "doc", "at", "l.*")


def _first_ranks(lines: DataFrame) -> DataFrame:
    """(line, rank): where the suffixes starting with the line begin in the suffix array.

    Repeated lines only, in the order of their ids. Ranks are running sums within ranges of
    ids, on top of the totals of the ranges before.
    """
    counts = written(lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                     .withColumn("range", F.shiftrightunsigned("line", 64 - _RANGE_BITS)), "line-counts")
    totals = counts.groupBy("range").agg(F.sum("n").alias("n"))  # at most 2**_RANGE_BITS rows
    before = totals.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("base"))
    inside = F.sum("n").over(Window.partitionBy("range").orderBy("line")) - F.col("n")
    return counts.withColumn("inside", inside).join(before, "range").select("line", (F.col("base") + F.col("inside")).alias("rank"))


def _doubled(ranks: DataFrame, step: int) -> DataFrame:
    """Ranks by twice as many lines, of the suffixes that still share them with another."""
    later = ranks.select("row", (F.col("at") - step).alias("at"), F.col("rank").alias("next"))
    pairs = ranks.join(later, ["row", "at"])
    intervals = pairs.groupBy("rank", "next").agg(F.count(F.lit(1)).alias("n"))
    start = F.sum("n").over(Window.partitionBy("rank").orderBy("next")) - F.col("n") + F.col("rank")
    kept = intervals.withColumn("start", start).where("n > 1").drop("n")
    return pairs.join(kept, ["rank", "next"]).select("row", "at", F.col("start").alias("rank"))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """(row, lines): per text with something to remove, the positions of its lines that are
    later copies. ``row`` is the hash of key and text."""
    lines = written(_lines(docs, key, text, min_words), "lines")
    ranked = written(lines.join(_first_ranks(lines), "line").drop("line"), "line-ranks")
    runs = ranked.select("row", "doc", "at", "to", "back").withColumn("run", F.explode(F.array_distinct(F.array(
        F.struct(F.col("at").alias("start"), F.col("to").alias("length")),
        F.struct((F.col("at") - F.col("back") + 1).alias("start"), F.col("back").alias("length")))))) \
        .select("row", "doc", "run.*").where("length is not null").distinct()
    ranks, block, copies = ranked.select("row", "at", "rank"), 1, []
    while block <= min_words:
        here = runs.where((F.col("length") >= block) & (F.col("length") < 2 * block))
        head = ranks.select("row", F.col("at").alias("start"), F.col("rank").alias("head"))
        tail = ranks.select("row", F.col("at").alias("tail_at"), F.col("rank").alias("tail"))
        named = here.join(head, ["row", "start"]).withColumn("tail_at", F.col("start") + F.col("length") - block) \
            .join(tail, ["row", "tail_at"])
        name = ["length", "head", "tail"]
        first = named.groupBy(*name).agg(F.min(F.struct("doc", "row", "start")).alias("first"), F.count(F.lit(1)).alias("n")) \
            .where("n > 1").drop("n")
        # Within one text a run that overlaps its own first occurrence is not a copy of it.
        apart = (F.col("row") != F.col("first.row")) | (F.col("start") >= F.col("first.start") + F.col("length"))
        copies.append(written(named.join(first, name).where(apart).select("row", "start", "length"), "line-copies"))
        ranks = written(_doubled(ranks, block), "line-ranks")
        block *= 2
        if ranks.isEmpty():
            break
    found = copies[0]
    for more in copies[1:]:
        found = found.union(more)
    gone = found.select("row", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")).distinct()
    return gone.join(lines.select("row", "at", "position"), ["row", "at"]).groupBy("row").agg(
        F.sort_array(F.collect_list("position")).alias("lines"))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` without the lines of repeated runs, plus ``removed_lines`` (how many).

    The occurrence in the smallest ``key`` stays whole. Texts without repeated runs, NULL
    included, come back unchanged; a text that is a later copy throughout becomes empty.
    Rows equal in key and text count as one text and are treated alike. A column named
    ``removed_lines`` is replaced.
    """
    given = docs.drop("removed_lines")
    found = written(repeated_lines(given, key, text, min_words), "line-removals")
    joined = join_to_texts(given.withColumn("__row", F.xxhash64(F.col(key), F.col(text))),
                           found.select(F.col("row").alias("__row"), F.col("lines").alias("__gone")), "__row", "left")

    def without_gone(lines: Column) -> Column:
        # Set difference hashes the positions, so a text with a million removed lines takes one pass.
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__gone"))
        return F.array_join(F.transform(left, lambda i: lines[i]), "\n")

    kept = F.transform(F.array(F.split(F.col(text), "\n")), without_gone)[0]
    shown = {text: F.when(F.col("__gone").isNull(), F.col(text)).otherwise(kept)}
    return joined.select(*[shown.get(c, F.col(f"`{c}`")).alias(c) for c in given.columns],
                         F.coalesce(F.size("__gone"), F.lit(0)).alias("removed_lines"))
