"""Properties on random small inputs: order- and partition-independence, idempotent merges."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ticketlake.operators.dedup import latest_per_key
from ticketlake.operators.merge import upsert
from ticketlake.plans import marts
from ticketlake.schemas import COMPLAINT

STAMPS = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
ids = st.sampled_from(["A", "B", "C", ""])
texts = st.one_of(st.none(), st.sampled_from(["x", "y", "Y", " y"]))
stamps = st.one_of(st.none(), st.sampled_from(STAMPS))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _brute_latest(rows):
    def key(r):
        return tuple((v is not None, v if v is not None else "") for v in (r[2], r[1]))

    best = {}
    for r in rows:
        if r[0] not in best or key(r) > key(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=repr)


@SETTINGS
@given(st.lists(st.tuples(ids, texts, stamps), min_size=1, max_size=25), st.integers(1, 7))
def test_latest_per_key_equals_brute_force_under_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v string, ts timestamp_ntz").repartition(parts)
    got = sorted((tuple(r) for r in latest_per_key(df, ["k"], ["ts"]).collect()), key=repr)
    assert got == _brute_latest(rows)


def _complaint(cid, status, day):
    return (cid, "C1", "A1", "Billing", status, STAMPS[0], None, "call", STAMPS[day])


complaints = st.lists(st.tuples(ids, texts, st.integers(0, 2)), min_size=1, max_size=20)


@SETTINGS
@given(complaints, complaints)
def test_upsert_is_idempotent_and_keeps_unmatched_rows(spark, target_rows, delta_rows):
    target = spark.createDataFrame([_complaint(*r) for r in target_rows], COMPLAINT)
    delta = marts.newest_per_complaint(spark.createDataFrame([_complaint(*r) for r in delta_rows], COMPLAINT))
    once = upsert(target, delta, ["complaint_id"])
    twice = upsert(once, delta, ["complaint_id"])
    as_rows = sorted((tuple(r) for r in once.collect()), key=repr)
    assert as_rows == sorted((tuple(r) for r in twice.collect()), key=repr)
    delta_ids = {r[0] for r in delta.collect()}
    kept = [tuple(r) for r in target.collect() if r[0] not in delta_ids]
    assert sorted(kept, key=repr) == sorted((r for r in as_rows if r[0] not in delta_ids), key=repr)


@SETTINGS
@given(complaints)
def test_day_by_day_merges_equal_the_deduplicated_full_build(spark, rows):
    staged = spark.createDataFrame([_complaint(*r) for r in rows], COMPLAINT)
    fact = spark.createDataFrame([], COMPLAINT)
    for day in STAMPS:
        fact = marts.merge_fact(fact, staged.where(staged.load_timestamp == day))
        fact = spark.createDataFrame(fact.collect(), COMPLAINT)
    expected = marts.newest_per_complaint(staged)
    assert sorted(map(tuple, fact.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
