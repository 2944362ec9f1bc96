"""Operators on small hand-built rows, odd rows included (NULLs, ties, repeats)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticketlake.functions.paths import batch_id, strip_etag
from ticketlake.functions.text import clean_email, null_if_token
from ticketlake.functions.timestamps import parse_ts, truncate_ms, truncate_seconds, try_parse_ts
from ticketlake.layout import LakeLayout
from ticketlake.operators import files as fileops
from ticketlake.operators import quality
from ticketlake.operators.columns import conform, normalize_columns
from ticketlake.operators.dedup import latest_per_key, max_per_key
from ticketlake.operators.merge import upsert
from ticketlake.plans import marts
from ticketlake.schemas import COMPLAINT, RAW_AGENTS

T0 = dt.datetime(2025, 11, 20, 0, 0, 0)
T1 = dt.datetime(2025, 11, 21, 0, 0, 0)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_latest_per_key_breaks_ties_on_remaining_columns_nulls_lowest(spark):
    df = spark.createDataFrame([
        ("a", "x", T0), ("a", "y", T1), ("a", None, T1),   # newest stamp wins, then greatest value
        ("b", None, T0), ("b", "z", T0),                     # a NULL loses to any value
        ("c", "q", None), ("c", "p", T0),                    # a NULL stamp is lowest
        ("d", "same", T0), ("d", "same", T0),                # exact repeats collapse
    ], "k string, v string, ts timestamp_ntz")
    out = latest_per_key(df, ["k"], ["ts"])
    assert rows(out) == sorted([("a", "y", T1), ("b", "z", T0), ("c", "p", T0), ("d", "same", T0)], key=repr)


def test_latest_per_key_does_not_depend_on_partitioning(spark):
    data = [(f"k{i % 7}", f"v{(i * 37) % 11}", T0 if i % 2 else T1) for i in range(200)]
    df = spark.createDataFrame(data, "k string, v string, ts timestamp_ntz")
    a = rows(latest_per_key(df.repartition(1), ["k"], ["ts"]))
    b = rows(latest_per_key(df.repartition(13, "v"), ["k"], ["ts"]))
    assert a == b and len(a) == 7


def test_max_per_key_mixes_rows_and_compares_by_code_point(spark):
    df = spark.createDataFrame([
        ("1", "Ann", "12", "B"), ("1", "ann", "9", None), ("2", None, None, None),
    ], "agent_id string, agent_name string, experience_type string, state string")
    out = rows(max_per_key(df, ["agent_id"]))
    assert out == [("1", "ann", "9", "B"), ("2", None, None, None)]


def _fact(spark, data):
    return spark.createDataFrame(data, COMPLAINT)


def _complaint(cid, ts, status="Backlog", channel="call", customer="C1"):
    return (cid, customer, "A1", "Billing", status, T0, None, channel, ts)


def test_upsert_replaces_every_repeat_of_a_matched_key_and_keeps_the_rest(spark):
    target = _fact(spark, [_complaint("X", T0), _complaint("X", T0), _complaint("Y", T0), _complaint("Y", T0)])
    delta = _fact(spark, [_complaint("X", T1, "Resolved"), _complaint("Z", T1)])
    out = upsert(target, delta, ["complaint_id"])
    got = rows(out.select("complaint_id", "resolution_status"))
    assert got == [("X", "Resolved"), ("Y", "Backlog"), ("Y", "Backlog"), ("Z", "Backlog")]
    again = upsert(out, delta, ["complaint_id"])
    assert rows(again) == rows(out)


def test_merge_fact_skips_rows_at_the_mark_and_collapses_shared_ids(spark):
    existing = _fact(spark, [_complaint("X", T0)])
    staged = _fact(spark, [
        _complaint("X", T0, "Resolved"),            # stamped exactly at the mark: skipped
        _complaint("S", T1, channel="webform"),    # one id in two channels: one row survives
        _complaint("S", T1, channel="social"),
    ])
    out = rows(marts.merge_fact(existing, staged).select("complaint_id", "resolution_status", "channel"))
    assert out == [("S", "Backlog", "webform"), ("X", "Backlog", "call")]


def test_merge_fact_can_key_on_id_and_channel(spark):
    existing = _fact(spark, [_complaint("S", T0, channel="webform"), _complaint("S", T0, channel="social")])
    staged = _fact(spark, [_complaint("S", T1, "Resolved", channel="social")])
    out = rows(marts.merge_fact(existing, staged, keys=("complaint_id", "channel"))
               .select("channel", "resolution_status"))
    assert out == [("social", "Resolved"), ("webform", "Backlog")]


def test_merge_fact_into_an_empty_fact_loads_everything(spark):
    empty = _fact(spark, [])
    staged = _fact(spark, [_complaint("X", T0), _complaint("X", T1, "Resolved")])
    out = rows(marts.merge_fact(empty, staged).select("complaint_id", "resolution_status"))
    assert out == [("X", "Resolved")]


def test_newest_per_complaint_is_stable_for_ties(spark):
    staged = _fact(spark, [_complaint("X", T1, "Backlog"), _complaint("X", T1, "Blocked")])
    out = rows(marts.newest_per_complaint(staged).select("resolution_status"))
    assert out == [("Blocked",)]


LISTING = "object_key string, size bigint, last_modified timestamp_ntz, etag string"
LEDGER = ("table_name string, file_path string, file_etag string, file_size bigint, "
          "last_modified timestamp_ntz, processed_at timestamp_ntz, rows_loaded int")
URL = "s3://cs-raw-lake-demo/"
P = "raw_datas/callcenters/"


def test_pending_files_classifies_every_kind_of_file(spark):
    listing = spark.createDataFrame([
        (P + "new.parquet", 10, T1, '"n"'),
        (P + "same.parquet", 10, T1, '"s"'),
        (P + "touched.parquet", 10, T1, '"t"'),        # only the time differs: up to date
        (P + "retagged.parquet", 10, T0, '"r2"'),
        (P + "resized.parquet", 11, T0, '"z"'),
        (P + "quoted.parquet", 10, T0, '"q"'),          # ledger kept the quotes: counts as changed
        (P + "day 1+x's.PARQUET", 10, T0, '"odd"'),     # odd characters and upper-case suffix
        (P + "notes.csv", 10, T0, '"c"'),
        (P + "part.parquet.crc", 10, T0, '"c"'),
        ("raw_datas/archive/old.parquet", 10, T0, '"a"'),
    ], LISTING)
    ledger = spark.createDataFrame([
        ("call_logs", URL + P + "same.parquet", "s", 10, T1, T1, 5),
        ("call_logs", URL + P + "touched.parquet", "t", 10, T0, T1, 5),
        ("call_logs", URL + P + "retagged.parquet", "r1", 10, T0, T1, 5),
        ("call_logs", URL + P + "resized.parquet", "z", 10, T0, T1, 5),
        ("call_logs", URL + P + "quoted.parquet", '"q"', 10, T0, T1, 5),
        ("call_logs", URL + P + "deleted.parquet", "d", 10, T0, T1, 5),
        ("webforms", URL + P + "new.parquet", "n", 10, T0, T1, 5),    # another table's row does not count
    ], LEDGER)
    pending = fileops.pending_files(fileops.loadable_files(listing, LakeLayout()), ledger)
    got = dict(rows(pending.select("object_key", "status")))
    assert got == {
        P + "new.parquet": "new",
        P + "retagged.parquet": "changed",
        P + "resized.parquet": "changed",
        P + "quoted.parquet": "changed",
        P + "day 1+x's.PARQUET": "new",
    }


def test_verify_files_compares_exactly(spark):
    listing = spark.createDataFrame([(P + "a b.parquet", 1, T0, '"x"')], LISTING)
    wanted = spark.createDataFrame([(URL + P + "a b.parquet",), (URL + P + "a%20b.parquet",),
                                    ("s3://other/" + P + "a b.parquet",), (URL + P + "a b.parquet",)],
                                   "file_path string")
    got = rows(fileops.verify_files(wanted, listing, URL))
    assert got == sorted([(URL + P + "a b.parquet", P + "a b.parquet", "ok"),
                          (URL + P + "a%20b.parquet", P + "a%20b.parquet", "missing"),
                          ("s3://other/" + P + "a b.parquet", None, "bad_url")], key=repr)


def test_record_files_upserts_true_counts_and_keeps_other_rows(spark):
    ledger = spark.createDataFrame([
        ("call_logs", URL + P + "a.parquet", "old", 10, T0, T0, 999),
        ("call_logs", URL + P + "gone.parquet", "g", 10, T0, T0, 7),
    ], LEDGER)
    loaded = spark.createDataFrame([
        ("call_logs", P + "a.parquet", URL + P + "a.parquet", 12, T1, "new"),
        ("call_logs", P + "b.parquet", URL + P + "b.parquet", 5, T1, "b"),
        ("call_logs", P + "empty.parquet", URL + P + "empty.parquet", 1, T1, "e"),
    ], "table_name string, object_key string, file_path string, size bigint, last_modified timestamp_ntz, etag string")
    counts = spark.createDataFrame([("call_logs", P + "a.parquet", 3), ("call_logs", P + "b.parquet", 7)],
                                   "table_name string, object_key string, rows bigint")
    out = fileops.record_files(ledger, loaded, counts, "2026-01-01 06:00:00")
    got = {r["file_path"]: (r["file_etag"], r["rows_loaded"]) for r in out.collect()}
    assert got == {URL + P + "a.parquet": ("new", 3), URL + P + "b.parquet": ("b", 7),
                   URL + P + "empty.parquet": ("e", 0), URL + P + "gone.parquet": ("g", 7)}


def test_batch_id_ignores_listing_order(spark):
    df = spark.createDataFrame([(["b", "a", "c"],), (["c", "b", "a"],)], "p array<string>")
    ids = {r[0] for r in df.select(batch_id(F.col("p"))).collect()}
    import hashlib

    assert ids == {hashlib.md5(b"a,b,c").hexdigest()[:8]}


def test_feed_readiness_reports_then_fails_on_an_empty_prefix(spark):
    listing = spark.createDataFrame([("raw_datas/customers/_SUCCESS", 0, T0, '"x"')], LISTING)
    ready = fileops.feed_readiness(listing, LakeLayout()).collect()
    assert len(ready) == 5
    assert {r["table_name"]: r["objects"] for r in ready}["customers"] == 1
    with pytest.raises(fileops.FeedsNotReady, match="raw_datas/agents/"):
        fileops.require_ready(ready)


def test_load_summary_adds_a_total_row(spark):
    results = spark.createDataFrame([("a", "success", 2, 10), ("b", "skipped", 0, 0)],
                                    "table_name string, status string, files bigint, rows bigint")
    got = rows(fileops.load_summary(results))
    assert got == sorted([("a", "success", 2, 10), ("b", "skipped", 0, 0), (None, None, 2, 10)], key=repr)


def test_time_truncation_and_parsing(spark):
    df = spark.createDataFrame([("2025-11-20 10:00:00.123999",), ("2025-11-20T10:00:05",), ("11/20/2025 10:00:00",),
                                ("1/2/2025 10:00:00",), ("",), ("junk",), (None,)], "s string")
    out = df.select("s", try_parse_ts(F.col("s")).alias("t"))
    out = out.select("s", "t", truncate_ms(F.col("t")).alias("ms"), truncate_seconds(F.col("t")).alias("sec"))
    got = {r["s"]: (r["t"], r["ms"], r["sec"]) for r in out.collect()}
    assert got["2025-11-20 10:00:00.123999"] == (dt.datetime(2025, 11, 20, 10, 0, 0, 123999),
                                                 dt.datetime(2025, 11, 20, 10, 0, 0, 123000),
                                                 dt.datetime(2025, 11, 20, 10, 0, 0))
    assert got["2025-11-20T10:00:05"][0] == dt.datetime(2025, 11, 20, 10, 0, 5)
    assert got["11/20/2025 10:00:00"][0] == dt.datetime(2025, 11, 20, 10, 0, 0)
    assert got["1/2/2025 10:00:00"][0] == dt.datetime(2025, 1, 2, 10, 0, 0)
    assert got[""][0] is None and got["junk"][0] is None and got[None][0] is None


def test_strict_parse_raises_on_junk_but_not_on_blank(spark):
    ok = spark.createDataFrame([("",), ("  ",), ("2025-01-01 00:00:00",)], "s string")
    assert [r[0] for r in ok.select(parse_ts(F.col("s"))).collect()].count(None) == 2
    bad = spark.createDataFrame([("junk",)], "s string")
    with pytest.raises(Exception, match="unparseable"):
        bad.select(parse_ts(F.col("s"))).collect()


def test_null_tokens_and_email_cleaning(spark):
    df = spark.createDataFrame([("NA",), ("n/a",), ("",), (" ",), ("None",), ("Null",), ("x",)], "s string")
    got = [r[0] for r in df.select(null_if_token(F.col("s"))).collect()]
    assert got == [None, None, None, " ", None, "Null", "x"]
    mail = spark.createDataFrame([("  Ann@Example.COM \t",)], "e string").select(clean_email(F.col("e"))).first()[0]
    assert mail == "ann@example.com \t"


def test_strip_etag_keeps_multipart_suffix(spark):
    got = spark.createDataFrame([('"abc-2"',)], "e string").select(strip_etag(F.col("e"))).first()[0]
    assert got == "abc-2"


def test_normalize_columns_raises_on_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`Call ID` int, `callid` int")
    with pytest.raises(ValueError, match="callid"):
        normalize_columns(df)


def test_conform_binds_by_name(spark):
    df = spark.createDataFrame([("S1", "7", "A1", "x")], "state string, experience string, agent_id string, extra string")
    out = conform(df, RAW_AGENTS)
    assert out.columns == RAW_AGENTS.fieldNames()
    assert rows(out) == [("A1", None, "7", "S1", None)]


def test_quality_rules_on_small_rows(spark):
    child = spark.createDataFrame([("1", "Resolved"), ("2", "resolved"), ("2", " Resolved"), (None, ""),
                                   ("3", None)], "k string, status string")
    parent = spark.createDataFrame([("1",), ("3",)], "k string")
    assert [r["k"] for r in quality.not_null(child, "k").collect()] == [None]
    assert rows(quality.unique(child, "k")) == [("2", 2)]
    assert rows(quality.accepted_values(child, "status", ["Resolved"])) == sorted(
        [("", 1), (" Resolved", 1), ("resolved", 1)], key=repr)
    assert rows(quality.relationships(child, "k", parent, "k")) == sorted(
        [("2", " Resolved"), ("2", "resolved")], key=repr)
    rules = [quality.Rule("c", "k", quality.NOT_NULL), quality.Rule("c", "k", quality.UNIQUE),
             quality.Rule("c", "status", quality.ACCEPTED_VALUES, values=("Resolved",)),
             quality.Rule("c", "k", quality.RELATIONSHIPS, parent="p", field="k")]
    got = rows(quality.run_checks({"c": child, "p": parent}, rules))
    assert got == sorted([("c", "k", "not_null", 1, False), ("c", "k", "unique", 1, False),
                          ("c", "status", "accepted_values", 3, False),
                          ("c", "k", "relationships", 2, False)], key=repr)


def test_skew_safe_left_join_matches_a_plain_left_join(spark):
    from ticketlake.operators.skew import hot_keys, skew_safe_left_join

    # One hot key with most rows, repeated identical rows, NULL keys and unknown keys.
    big = spark.createDataFrame([("H", i % 3) for i in range(300)] + [("a", 1), ("b", 2), (None, 3), (None, 3),
                                                                       ("zz", 4)], "k string, v int")
    small = spark.createDataFrame([("H", "hot"), ("a", "A"), ("b", "B"), ("c", "C")], "k string, name string")
    assert hot_keys(big, "k", 0.05) == ["H"]
    expected = rows(big.join(small, "k", "left").select("k", "v", "name"))
    broadcast = rows(skew_safe_left_join(big, small, "k", fraction=0.05, buckets=4))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = skew_safe_left_join(big, small, "k", fraction=0.05, buckets=4)
        assert "__salt" in salted._jdf.queryExecution().analyzed().toString()
        assert rows(salted) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert broadcast == expected and len(expected) == big.count()


def test_skew_safe_anti_join_matches_a_plain_anti_join(spark):
    from ticketlake.operators.skew import skew_safe_join

    big = spark.createDataFrame([("H", i) for i in range(200)] + [("a", 1), ("zz", 2), ("zz", 2), (None, 3)],
                                "k string, v int")
    small = spark.createDataFrame([("a",), ("c",)], "k string")
    expected = rows(big.join(small, "k", "left_anti"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert rows(skew_safe_join(big, small, "k", "left_anti", fraction=0.05, buckets=4)) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert rows(skew_safe_join(big, small, "k", "left_anti")) == expected


def test_ids_become_text_and_null_stays_null(spark):
    from ticketlake.functions.text import to_id_text

    df = spark.createDataFrame([(1001,), (None,)], "agent_id bigint")
    assert [r[0] for r in df.select(to_id_text(F.col("agent_id"))).collect()] == ["1001", None]
