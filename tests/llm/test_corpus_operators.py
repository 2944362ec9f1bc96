"""Corpus operators on small rows made up here, against brute-force versions.

``ODD`` holds the awkward cases every operator must take: NULL and empty texts, texts without
words or letters, a very long text, ties and a repeated row.
"""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlake.llm import (decontaminate, docstats, langid, linededup, mixing, ngramjoin, quality,
                            rulelists, tokenfiles, urlfilter)
from ticketlake.llm.queries import word_encoding

WORD = "[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n string"
_random = random.Random(7)


def _sentence(n: int, syllables: str = "ta ri mo ne lu ka so vi") -> str:
    return " ".join("".join(_random.choices(syllables.split(), k=_random.randint(1, 4))) for _ in range(n))


BASE = [_sentence(60) for _ in range(12)]
ODD = [None, "", " \n\t ", "12 34 !!", "Word", "é", BASE[0], BASE[0], "a\x00b | c\n" * 3, _sentence(9000)]
# An edited copy, one that keeps the head of a text, and a passage inside other words.
COPIES = [BASE[1].replace("ta", "TA", 1), BASE[1] + " extra", " ".join(BASE[2].split()[:40]), f"{_sentence(9)}\n{BASE[3]}\n{_sentence(9)}"]


@pytest.fixture(scope="module")
def rows():
    texts = BASE + ODD + COPIES
    out = [(i, t, "xx" if i % 2 else None, [None, "a", "b", "ä"][i % 4], 0, "own", "own") for i, t in enumerate(texts)]
    return [*out, out[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_statistics_match_plain_counts(docs, rows):
    def plain(text):
        text = text or ""
        words, seen, dup = re.findall(WORD, text), set(), 0
        for line in text.split("\n"):
            if re.search(WORD, line):
                dup += line in seen
                seen.add(line)
        runs = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(covered)

    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in docstats.text_statistics(docs).collect()}
    assert got == {r[0]: plain(r[1]) for r in rows}


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(WORD, lower(text or ""))
        sets[i] = {tuple(w[k:k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    # Tiny limits send the same rows through common tokens, long lists and several blocks.
    for limits in ({}, {"common_texts": 1, "crowd": 1, "block": 2}):
        got = ngramjoin.near_duplicates(docs, words=3, percent=80, **limits).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}
        assert len(got) == len(rows)


def test_texts_with_little_in_common_are_linked_at_a_low_setting(spark):
    texts = [" ".join(f"w{i}" for i in range(first, first + 100)) for first in (0, 66)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.component_id for r in ngramjoin.near_duplicates(docs, words=1, percent=20).collect()} == {0}


def test_near_duplicates_with_missing_and_repeated_keys(spark):
    near = [f"{BASE[k]} extra" for k in range(3)]
    rows = [(None, BASE[0]), (None, BASE[0]), (1, near[0]), (2, BASE[1]), (2, BASE[2]), (3, near[1]), (4, near[2])]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = ngramjoin.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 1), (0, 1), (1, 1), (2, 2), (2, 2), (3, 2), (4, 2)]
    kept = [(r.doc_id, r.text) for r in ngramjoin.one_per_group(docs).collect()]
    assert sorted(kept) == sorted([rows[2], rows[3], rows[4]])


def test_contamination_finds_passages_and_short_items(spark, docs, rows):
    items = [("long", BASE[3].upper()), ("short", "WORD"), ("none", "!!"), (None, None)]
    got = {r.doc_id: r for r in decontaminate.mark(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    hit = {i: set(r["items"] or []) for i, r in got.items() if r.contaminated}
    word = next(i for i, t, *_ in rows if t == "Word")
    passage = len(BASE) + len(ODD) + 3
    assert hit == {3: {"long"}, passage: {"long"}, word: {"short"}}
    assert got[passage].n_hit == 60 and got[passage].n_words == 78


def test_contamination_finds_items_with_missing_and_repeated_ids(spark, docs):
    items = spark.createDataFrame([(None, BASE[3]), ("two", BASE[4]), ("two", BASE[5])], "item_id string, text string")
    got = {r.doc_id: (r.n_hit, r["items"]) for r in decontaminate.mark(docs, items).where("doc_id in (3, 4, 5)").collect()}
    assert got == {3: (60, [None]), 4: (60, ["two"]), 5: (60, ["two"])}


def test_edited_passages_lie_near_their_items(spark):
    """Passages with a word changed in every window, a word left out and words put in."""
    items = [(f"i{n}", _sentence(45)) for n in range(6)]
    changed, dropped, grown, swapped = (items[n][1].split() for n in range(4))
    changed[5::9] = ["zzz"] * len(changed[5::9])
    del dropped[10::12]
    grown[20:20] = ["very", "much"]
    swapped = swapped[::-1]
    texts = [" ".join([_sentence(30), *w, _sentence(30)]) for w in (changed, dropped, grown, swapped)]
    rows = [*enumerate(texts), (4, items[4][1].upper()), (5, None), (6, ""), (7, _sentence(5000)), (0, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = decontaminate.mark(docs, spark.createDataFrame(items, "item_id string, text string"), near=True).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.near_items for r in got if r.near_items} == {0: ["i0"], 1: ["i1"], 2: ["i2"], 4: ["i4"]}
    assert {r.doc_id for r in got if r.contaminated} == {2, 4}


def test_repeated_lines_leave_the_first_copy(spark):
    a, b = _sentence(30), _sentence(30)
    texts = [(1, f"{a}\n{b}\nend"), (2, f"start\n{a}\n\n{b}\nother"), (3, a), (4, None), (5, f"{a}\n{b}\n{a}\n{b}")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in linededup.remove_repeated_lines(
        spark.createDataFrame(texts, "doc_id int, text string")).collect()}
    assert got == {1: (texts[0][1], 0), 2: ("start\n\nother", 2), 3: (a, 0), 4: (None, 0), 5: ("", 4)}


def test_a_long_log_of_repeated_lines_takes_one_pass(spark):
    lines = 60_000
    log = spark.createDataFrame([(1, "ping ok\n" * lines + "end")], "doc_id int, text string")
    (row,) = linededup.remove_repeated_lines(log).collect()
    assert row.removed_lines == lines - 25 and row.text == "ping ok\n" * 25 + "end"


def test_mix_meets_its_targets(spark):
    sizes = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("hot")).when(F.col("id") % 2 == 0, F.lit("b")).alias("source"),
        (F.col("id") % 50).alias("size"))
    targets = mixing.source_targets(sizes)
    rows = mixing.with_copies(sizes, mixing.thresholds(sizes, targets)).collect()
    taken = collections.Counter()
    for r in rows:
        taken[r.source] += r["size"] * r.copies
    want = {r.source: r.target for r in targets.collect()}
    assert sum(want.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert all(abs(taken[s] - want[s]) <= 50 for s in want) and all(r.copies <= 2 for r in rows)


@pytest.fixture(scope="module")
def encoding():
    return word_encoding()


def test_words_cut_into_pieces_get_the_tokenizers_ids():
    encoder = tokenfiles.Encoder(word_encoding())
    pick = random.Random(3)
    signs = [*map(chr, (*range(0x21, 0x7F), *range(0xA1, 0x130))), *"''stdlmLL\u0301\u4e00"]
    words = ["".join(pick.choices(signs, k=pick.randint(1, 9))) for _ in range(5000)]
    for word in [*words, "it's", "I'LL", "a<|endoftext|>b", "\u00b2x\u00bd"]:
        assert encoder.words[word.encode()] == encoder._whole(word), word


def test_a_large_vocabulary_stays_remembered():
    """150,000 words made up for the test: each is encoded once, also for its other spellings."""
    encoder = tokenfiles.Encoder(word_encoding())
    encode, encoded = encoder._piece, []
    encoder._piece = lambda piece: encoded.append(piece) or encode(piece)
    letters = "bcdfghjklmnprstvwxyz"
    words = ["".join(letters[i // 20 ** k % 20] for k in range(5)) for i in range(150_000)]
    text = " ".join(words).encode()
    assert encoder(text) == encoder(text)
    assert len(encoded) == len(words)
    assert encoder(words[-1].capitalize().encode()) == encoder(words[-1].encode()) and len(encoded) == len(words)


def test_token_files_round_trip(spark, docs, rows, encoding, workdir_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(encoding.tokenizer_json)
    tokenfiles.write_tokens(docs, workdir_path, encoding)
    start = 0
    got = sorted(tokenfiles.read_tokens(spark, workdir_path).collect(), key=lambda r: r.start)
    for (i, text, *_), r in zip(sorted(rows, key=lambda r: r[0]), got, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (r.key, r.start, r.n_tokens, r.ids) == (i, start, len(ids), ids)
        start += len(ids)
    assert [r.key for r in tokenfiles.read_tokens(spark, workdir_path, [5]).collect()] == [5]


@pytest.fixture()
def workdir_path(spark):
    from ticketlake.session import new_workspace

    return new_workspace(spark, "token-test")


def test_languages_and_rejection(spark):
    texts = [(i, _sentence(30, s), lang) for i in range(60) for s, lang in (("ta ri mo ne", "xx"), ("schu gno wyr kelb", "yy"))]
    model = langid.train(spark.createDataFrame(texts, "doc_id int, text string, lang string"))
    given = [(1, _sentence(20, "ta ri mo ne"), "keep"), (2, _sentence(20, "schu gno wyr kelb"), "keep"), (3, None, ""), (4, "12 !", ""),
             (5, "Жук ѣхал щука " * 9, ""), (6, "", "")]
    got = {r.doc_id: (r.lang_pred, r.lang_rejected) for r in langid.identify(
        spark.createDataFrame(given, "doc_id int, text string, lang_pred string"), model).collect()}
    assert got[1] == ("xx", False) and got[2] == ("yy", False) and got[5][1]
    assert got[3] == got[4] == got[6] == ("und", True)


def test_quality_models_separate_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    statistics = docstats.text_statistics(spark.read.parquet(f"{tables}/documents.parquet")).cache()
    train = labels.where("doc_id % 3 > 0")
    verdicts = statistics.select("doc_id", (quality.train(statistics, train).score() >= 0.3).cast("int").alias("scored"),
                                 rulelists.learn(statistics, train).accepts().cast("int").alias("ruled"))
    held_out = verdicts.join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert sum(r.scored == r.quality for r in held_out) >= 0.95 * len(held_out)
    assert sum(r.ruled == r.quality for r in held_out) >= 0.9 * len(held_out)


def test_url_rules_and_classifier(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/")]
    urls = ["https://a.example.net/en/1", "http://x.net/", "http://x.net", "HTTP://A.Example.com/de/5?q#z", None, "no url",
            "https://m.super-casino.example.com/en/7", "https://village-library.example.org/en/7"]
    got = urlfilter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"),
                          urlfilter.train(urlfilter.labelled_urls(spark)), rules).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow") and got[1][2:] == ("net/", "block")
    assert got[2][:3] == ("x.net", "", None) and got[3] == ("a.example.com", "/de/5", "example.com/de/", "block")
    assert got[4][:3] == got[5][:3] == ("", "", None) and got[6][3] == "block" and got[7][3] == "allow"


def test_url_classifier_reads_the_registered_domain(spark):
    """Sites made up for the test."""
    blocked = ["shop.casino-bonus.com", "en.online-pills.net", "www.super-casino.org", "news.best-poker.co.uk"]
    allowed = ["shop.garden-books.com", "en.village-library.net", "www.city-museum.org", "news.winter-weather.co.uk"]
    pages = spark.createDataFrame([(h, f"https://{h}/en/7") for h in blocked + allowed], "page_id string, url string")
    got = {r.page_id: r.verdict for r in urlfilter.judge(pages, urlfilter.train(urlfilter.labelled_urls(spark))).collect()}
    assert got == dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")


def test_url_classifier_reads_the_path_and_names_it_has_not_seen(spark):
    urls = urlfilter.labelled_urls(spark)
    urls = urls.withColumn("name", F.regexp_extract("url", "(" + "|".join(
        sorted(urlfilter.BLOCKED_NAMES + urlfilter.ALLOWED_NAMES, key=len, reverse=True)) + ")", 1))
    page = spark.createDataFrame([(1, "https://example.org/casino-bonus/free-slots/online-pills"),
                                  (2, "https://example.org/library/chemistry")], "page_id int, url string")
    assert [r.verdict for r in urlfilter.judge(page, urlfilter.train(urls)).orderBy("page_id").collect()] == ["block", "allow"]

    left_out = F.crc32(F.col("name").cast("binary")) % 5 == 0
    model = urlfilter.train(urls.where(~left_out))
    judged = urlfilter.judge(urls.where(left_out), model, key="label").collect()
    right = sum((r.verdict == "block") == (r.label == 1) for r in judged) / len(judged)
    print("accuracy on names left out:", right, len(judged))
    assert right > 0.6


def test_pipeline_stages_keep_the_columns(spark, docs, data_root):
    import corpus_pipeline

    current = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, os.path.join(data_root, "sf0.001"))
        assert current.columns == docs.columns, name
