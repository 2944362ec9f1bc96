"""The runs over a table folder, each against a plain Python version of its result.

The folder is made up here: copies, edited copies, benchmark passages, NULLs, empty and long
texts, ties. Every plain version reads the rows one by one and compares all with all.
"""

from __future__ import annotations

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlake.llm import queries

WORD = "[^\x20\x09-\x0D]+"
TERM = "[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_random = random.Random(11)
SYLLABLES = {"en": "th er on an re he in ed nd ha", "de": "sch ein ich und ge ver keit zu ö ß"}


def _text(n: int, lang: str = "en", extra: tuple[str, ...] = ()) -> str:
    words = ["".join(_random.choices(SYLLABLES[lang].split(), k=_random.randint(1, 3))) for _ in range(n)]
    for word in extra:
        words[_random.randrange(n)] = word
    return " ".join(words)


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def remainder(doc_id, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


BENCHMARK = [(i, _text(n)) for i, n in enumerate([30, 20, 5, 13, 1])] + [(5, None), (6, ""), (7, "?! .")]
INSULTS = ("blockhead", "nitwit", "dunce")  # made-up stand-ins for toxic words


@pytest.fixture(scope="module")
def documents() -> list[tuple]:
    texts = [(_text(60, lang, INSULTS if i % 3 == 0 else ()), lang) for i in range(120) for lang in ("en", "de")]
    base = [t for t, _ in texts[:6]]
    texts += [(base[0], "en"), (base[0], None), (base[1] + " more", "en"), (base[2].upper(), "en"),
              (f"{base[3]}\n{base[3]}\nx", "en"), (None, "en"), ("", "en"), (" \n\t", None), ("12 34 !!", "en"), ("a", "de"),
              (_text(40) + " " + BENCHMARK[0][1].upper() + " " + _text(40), "en"), (BENCHMARK[1][1].replace(" ", ", "), "en"),
              (BENCHMARK[2][1], "en"), (_text(8000), "en"), ("| $$ # " * 9, None)]
    return [(i, t, lang, [None, "a", "b", "c"][i * 7 // 3 % 4], len(t or "")) for i, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, documents) -> str:
    from ticketlake.session import new_workspace

    path = new_workspace(spark, "query-tables")
    labels = [(i, int("|" not in (t or "")), int(any(w in (t or "") for w in INSULTS)))
              for i, t, *_ in documents if i % 10 and i < 240]
    vectors = [(i, [_random.gauss(0, 0.2) for _ in range(6)], i % 3) for i in range(700)]
    vectors[5:9] = [(5, None, 1), (6, [0.1] * 5 + [None], 1), (7, [0.1] * 5 + [math.inf], 1), (8, [0.1] * 6, None)]
    vectors += [(700 + i, vectors[100][1], i % 2) for i in range(12)]
    pages = [(0, "https://shop.Example.NET/en/a?b"), (1, "http://x.example.net/de/#"), (2, "http://example.com/de/x"),
             (3, "http://wexample.com/de/x"), (4, "ftp://a.org/fr/"), (5, None), (6, "no scheme"), (7, "http://a.org")]
    for name, rows, schema in [
            ("documents", documents, "doc_id long, text string, lang string, source string, n_chars int"),
            ("benchmark", BENCHMARK, "item_id long, text string"), ("labels", labels, "doc_id long, quality int, toxic int"),
            ("embeddings", vectors, "vec_id long, embedding array<float>, label int"), ("pages", pages, "page_id long, url string")]:
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{path}/{name}.parquet")
    return path


def test_token_files_hold_the_tokenizers_ids(spark, folder, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want, start = set(), 0
    for i, text, *_ in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.add((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert {tuple(r)[:4] for r in queries.token_files(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32").collect()} == want


def test_mixture_fills_every_source_to_its_target(spark, folder, documents):
    sizes = {i: len(re.findall(WORD, t or "")) for i, t, *_ in documents}
    totals = collections.Counter()
    for i, _, _, source, _ in documents:
        totals[source] += sizes[i]
    weights = dict(zip([*sorted(s for s in totals if s is not None), None], (5, 2, 1, 5), strict=True))
    target, left, open_ = {}, 1.5 * sum(totals.values()), set(totals)
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 2 * totals[s]}
        for s in full or open_:
            target[s] = 2.0 * totals[s] if full else level * weights[s]
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    rows = queries.mixture_sizes(spark, folder).collect()
    taken = collections.Counter()
    for r in rows:
        assert r.size == sizes[r.doc_id] and r.source_size == totals[r.source] and r.target == pytest.approx(target[r.source])
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    longest = collections.defaultdict(int)
    for i, _, _, source, _ in documents:
        longest[source] = max(longest[source], sizes[i])
    assert len(rows) == len(documents) and all(abs(taken[s] - target[s]) <= longest[s] / 2 + 1 for s in totals)


def test_groups_of_near_duplicates(spark, folder, documents):
    def shingles(text):
        words = re.findall(WORD, lower(text))
        return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())

    sets = {i: shingles(t) for i, t, *_ in documents}
    root = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 90 * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    got = queries.near_duplicate_groups(spark, folder).select("doc_id", "n_shingles", "component_id").collect()
    assert {tuple(r) for r in got} == {(i, len(s), root[i]) for i, s in sets.items()}


def test_contaminated_documents(spark, folder, documents):
    import hashlib

    items = {i: re.findall(TERM, lower(t)) for i, t in BENCHMARK}
    want = set()
    for i, text, *_ in documents:
        words, hit, found = re.findall(TERM, lower(text)), set(), set()
        for item, w in items.items():
            span = min(13, len(w))
            for window in {tuple(w[k:k + span]) for k in range(len(w) - span + 1)} if w else ():
                for at in range(len(words) - span + 1):
                    if tuple(words[at:at + span]) == window:
                        hit |= set(range(at, at + span))
                        found.add(str(item))
        names = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want.add((i, len(words), len(hit), len(found), names, bool(hit) and 20 * len(hit) >= len(words)))
    got = queries.contaminated_documents(spark, folder).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert {tuple(r) for r in got.collect()} == want


def test_quality_rules_keep_the_base_rules(spark, folder, documents):
    want = {}
    for i, text, *_ in documents:
        words, lines, again = re.findall(WORD, text or ""), collections.Counter(), 0
        for line in (text or "").split("\n"):
            if re.search(WORD, line):
                again += lines[line] > 0
                lines[line] += 1
        runs = collections.Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeats = {k + j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(8)}
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeats),
                   len(words) < 20 or 100 * len(repeats) > 30 * len(words))
    rows = queries.quality_rules(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows} == want
    assert not any(r.kept and r.base_failed for r in rows) and sum(r.kept for r in rows) > 200


def test_url_rules_by_host_and_path(spark, folder):
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.url_verdicts(spark, folder).collect()}
    assert got[0] == ("shop.example.net", "/en/a", "example.net/en/", "allow")
    assert got[1] == ("x.example.net", "/de/", "net/", "block")
    assert got[2] == ("example.com", "/de/x", "example.com/de/", "block")
    assert got[3][:3] == ("wexample.com", "/de/x", None) and got[4] == ("a.org", "/fr/", "org/fr/", "allow")
    assert got[5][:3] == got[6][:3] == ("", "", None) and got[7][:3] == ("a.org", "", None)


def test_languages_of_held_out_documents(spark, folder, documents):
    got = {r.doc_id: r for r in queries.languages(spark, folder).collect()}
    assert all(got[i].held_out == (remainder(i, 5) == 0) and 0 <= got[i].score <= 1 for i, *_ in documents)
    for i, text, lang, *_ in documents:
        if not re.search(r"[^\W\d_]", text or ""):
            assert got[i].lang_pred == "und"
        elif i < 240:
            assert got[i].lang_pred == lang


@pytest.mark.parametrize("run, least", [("quality_scores", 0.3), ("toxicity_scores", 0.5)])
def test_scores_and_their_thresholds(spark, folder, documents, run, least):
    rows = getattr(queries, run)(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == [i for i, *_ in documents]
    assert all(r.held_out == (remainder(r.doc_id, 5) == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= least) for r in rows)


def test_toxic_texts_are_told_from_held_out_documents(spark, folder, documents):
    toxic = {i: any(w in (t or "") for w in INSULTS) for i, t, *_ in documents if i < 240}
    rows = [r for r in queries.toxicity_scores(spark, folder).collect() if r.held_out and r.doc_id in toxic]
    assert len(rows) > 30 and sum(r.predicted == toxic[r.doc_id] for r in rows) >= 0.9 * len(rows)


def test_search_ranks_as_scoring_every_document_does(spark, folder, documents):
    terms = {i: collections.Counter(re.findall(TERM, lower(t))) for i, t, *_ in documents}
    terms = {i: c for i, c in terms.items() if c}
    n, total = len(terms), sum(sum(c.values()) for c in terms.values())
    df = collections.Counter(w for c in terms.values() for w in c)
    want = set()
    for item, text in BENCHMARK:
        scores = []
        for i, c in terms.items():
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m))
                        for w in re.findall(TERM, lower(text)) if w in c)
            scores += [(-score, i)] if score > 0 else []
        want |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)}
    assert {tuple(r) for r in queries.search_results(spark, folder).collect()} == want


def test_hard_negatives_match_a_scan_of_all_vectors(spark, folder):
    rows = {}
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        if r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            rows[r.vec_id] = ((r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [math.floor(256 * x) for x in r.embedding])
    want = set()
    for anchor in (i for i in rows if i % 100 == 0):
        ranked = sorted((-sum(a * b for a, b in zip(rows[anchor][1], v, strict=True)), i, label) for i, (label, v) in rows.items() if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == rows[anchor][0]][:5]:
            fits = [(-s, i) for s, i, label in ranked if label != rows[anchor][0] and 80 * -p <= 100 * -s <= 100 * -p]
            want |= {(anchor, positive, rank, i, -p, s) for rank, (s, i) in enumerate(fits[:5], 1)}
    assert {tuple(r) for r in queries.hard_negatives(spark, folder).collect()} == want


def test_new_operators_take_empty_tables_and_missing_or_repeated_keys(spark):
    from ticketlake.llm import lexical, negatives, toxicity

    docs = spark.createDataFrame([(None, "aa bb"), (1, "aa bb"), (1, "aa bb"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(None, "aa"), (None, "aa"), (3, "zz"), (4, None)], "item_id long, text string")
    # Three of three texts hold the term, so its weight is ln(8 / 7).
    got = lexical.search(lexical.index_documents(docs), items).orderBy("rank").collect()
    assert [(r.item_id, r["rank"], r.key) for r in got] == [(None, 1, 1), (None, 2, 1), (None, 3, None)]
    assert lexical.search(lexical.index_documents(docs.limit(0)), items).count() == 0
    assert lexical.search(lexical.index_documents(docs, queries=items), items.limit(0)).count() == 0
    rows = spark.createDataFrame([(None, 1, [1]), (1, 1, [2, 1]), (1, 1, [2, 1]), (2, 1, [2]), (3, 0, [2]), (4, 0, None)],
                                 "id long, label int, vector array<long>")
    assert {tuple(r) for r in negatives.mine(rows, rows.where("id = 1")).collect()} == {(1, 2, 1, 3, 4, 4)}
    assert negatives.mine(rows.limit(0), rows).count() == 0 and negatives.mine(rows, rows.limit(0)).count() == 0
    labels = spark.createDataFrame([(1, None), (2, 1), (None, 0)], "doc_id long, toxic int")
    assert max(r.score for r in toxicity.score(docs, toxicity.train(docs, labels.limit(0))).collect()) < 1e-9
    assert toxicity.score(docs.limit(0), toxicity.train(docs.limit(0), labels)).count() == 0


def test_pipeline_over_documents_whose_columns_look_like_its_own(spark, folder, documents):
    import corpus_pipeline
    from ticketlake.session import new_workspace

    path = new_workspace(spark, "pipeline-tables")
    own = ["lang_pred", "lang_rejected", "target", "copies", "source_size"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("*", *[F.lit("own").alias(c) for c in own])
    docs.write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{path}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, path)
        assert kept.columns == docs.columns
    kept = kept.collect()
    assert len(kept) > 240 and all(r[c] == "own" for r in kept for c in own)
    texts = {i: t for i, t, *_ in documents}
    assert {r.text for r in kept} <= set(texts.values()) and not any(r.text == BENCHMARK[1][1].replace(" ", ", ") for r in kept)
    result = corpus_pipeline.run(spark, path)
    assert collections.Counter(r.doc_id for r in result.collect()) == collections.Counter(r.doc_id for r in kept)
