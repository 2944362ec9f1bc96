"""Writing jobs on small tables the tests build: loads, restarts, streams and the daily replay."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from ticketlake.jobs.backfill import replay_daily
from ticketlake.jobs.marts import MartStore
from ticketlake.plans.marts import COMPLAINT_TIEBREAK
from ticketlake.plans.tracking import staged_fact
from ticketlake.schemas import COMPLAINT, COMPLAINT_COLUMNS

T0 = dt.datetime(2025, 11, 20, 1, 0, 0)
T1 = dt.datetime(2025, 11, 21, 1, 0, 0)
T2 = dt.datetime(2025, 11, 22, 1, 0, 0)
P = "raw_datas/callcenters/"
URL = "s3://cs-raw-lake-demo/"


def _call(cid, key, ts=T0, status="Backlog"):
    return (cid, "CUS1", "Billing", "A1", T0, None, status, T0, ts, key)


def _ledger(wh):
    return {r["file_path"]: (r["file_etag"], r["rows_loaded"]) for r in wh.ledger.read().collect()}


def _staged(cid, ts, status="Backlog", channel="call"):
    return (cid, "CUS1", "A1", "Billing", status, T0, None, channel, ts)


def _newest_by_brute_force(rows):
    """Per id, the row with the greatest (stamp, remaining columns), NULLs lowest."""
    order = ["load_timestamp", *COMPLAINT_TIEBREAK]
    idx = [COMPLAINT_COLUMNS.index(c) for c in order]

    def key(r):
        return tuple((r[i] is not None, r[i] if r[i] is not None else "") for i in idx)

    best = {}
    for r in rows:
        if r[0] is not None and (r[0] not in best or key(r) > key(best[r[0]])):
            best[r[0]] = r
    return sorted(best.values(), key=repr)


DAYS = [
    _staged("X", T0), _staged("X", T0), _staged("Y", T0, "Blocked"),     # day one repeats stay
    _staged("X", T1, "Resolved"), _staged("X", T1, "Blocked"),          # later day: one newest row
    _staged("Z", T1, channel="webform"), _staged("Z", T1, channel="social"),
    _staged("Z", T2, "Resolved", "social"),
]


def test_daily_replay_equals_the_closed_form(spark, workdir):
    staged = spark.createDataFrame(DAYS, COMPLAINT)
    facts = replay_daily(spark, staged, f"{workdir}/replay")
    assert facts.latest_number() == 2
    got = sorted((tuple(r) for r in facts.read().collect()), key=repr)
    later = [r for r in DAYS if r[8].date() > T0.date()]
    later_ids = {r[0] for r in later}
    expected = _newest_by_brute_force(later) + [r for r in DAYS if r[0] not in later_ids]
    assert got == sorted(expected, key=repr)


def test_a_replay_stores_each_change_once(spark, workdir):
    rows = [_complaint(f"old {i}", "Backlog", 1) for i in range(50)] + [_complaint("old 0", "Resolved", d) for d in range(2, 7)]
    facts = replay_daily(spark, spark.createDataFrame(rows, COMPLAINT), f"{workdir}/replay")
    stored = spark.read.option("recursiveFileLookup", True).schema("complaint_id string").parquet(facts.root)
    assert stored.count() == len(rows)
    assert facts.row_counts() == {n: facts.read(n).count() for n in range(6)} == dict.fromkeys(range(6), 50)


def test_more_days_of_a_replay_take_no_more_jobs(spark, workdir):
    def jobs(days):
        rows = [_complaint(f"id {d % 4}", "Backlog", d) for d in range(1, days + 1)]
        spark.sparkContext.setJobGroup(f"replay of {days} days", "")
        facts = replay_daily(spark, spark.createDataFrame(rows, COMPLAINT), f"{workdir}/replay-{days}")
        found = spark.sparkContext.statusTracker().getJobIdsForGroup(f"replay of {days} days")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert facts.numbers() == list(range(days))
        return len(found)

    assert jobs(25) <= jobs(5) + 3


def test_stored_repairs_reach_the_fact_without_salting(spark, workdir):
    from ticketlake.jobs.marts import MartStore
    from ticketlake.plans.repairs import relink

    fact = spark.createDataFrame([("1", " cus1", "A1.0"), ("2", "CUS1", "nan"), ("3", "x", "A1")], "complaint_id string, customer_id string, agent_id string")
    known = spark.createDataFrame([("CUS1",)], "customer_id string"), spark.createDataFrame([("A1",)], "agent_id string")
    linked = relink(fact, *known, MartStore(spark, f"{workdir}/relink").publish_dimension)
    assert "explode" not in linked._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, linked.collect())) == [("1", "CUS1", "A1"), ("2", "CUS1", None), ("3", "x", "A1")]


def test_recorded_ledger_equals_the_computed_one(spark, small):
    from ticketlake.entrypoints import files

    loaded = sorted(map(tuple, files.record_loaded_files(spark, small).collect()), key=repr)
    computed = sorted(map(tuple, files.expected_ledger(spark, small).collect()), key=repr)
    assert loaded == computed


def _complaint(complaint_id, status, day):
    """A made-up complaint row."""
    when = dt.datetime(2025, 1, day)
    return (complaint_id, "c", "a", "Billing", status, when, None, "call", when)


def test_a_merge_writes_only_the_buckets_of_its_ids(spark, workdir):
    from ticketlake.schemas import COMPLAINT

    store = MartStore(spark, workdir)
    store.write_fact(spark.createDataFrame([_complaint(f"K{i}", "Backlog", 1) for i in range(300)] + [_complaint("K7", "old", 1)], COMPLAINT))
    before = {r.bucket: r.folder for r in store.facts.manifest()}
    fact = store.merge_fact(spark.createDataFrame(
        [_complaint("K7", "Resolved", 2), _complaint("K8", "late", 1), _complaint("N1", "Backlog", 3)], COMPLAINT))
    after = {r.bucket: r.folder for r in store.facts.manifest()}
    changed = [b for b in after if after[b] != before.get(b)]
    assert 1 <= len(changed) <= 2 and len(before) > 20
    rows = {r.complaint_id: r.resolution_status for r in fact.collect()}
    # K8's row is not above the mark, so it doesn't enter.
    assert (len(rows), fact.count(), rows["K7"], rows["K8"], rows["N1"]) == (301, 301, "Resolved", "Backlog", "Backlog")
    assert store.facts.newest() == dt.datetime(2025, 1, 3) and store.facts.newest(0) == dt.datetime(2025, 1, 1)
    assert store.facts.read(0).count() == 301 and sum(r.rows for r in store.facts.manifest()) == 301


def test_old_snapshots_of_a_replay_expire(spark, workdir):
    from ticketlake.jobs.backfill import expire_snapshots, replay_daily
    from ticketlake.schemas import COMPLAINT
    from ticketlake.sources.store import SnapshotTable

    rows = [_complaint(i, "Backlog", day) for i, day in [("A", 1), ("A", 1), ("B", 1), ("A", 3), ("C", 3), ("D", 9), ("D", 11)]]
    facts = replay_daily(spark, spark.createDataFrame(rows, COMPLAINT), workdir)
    got = [(r.snapshot_date.day, r.rows, r.kept) for r in expire_snapshots(facts).orderBy("snapshot_date").collect()]
    assert got == [(1, 3, False), (3, 3, False), (9, 4, True), (11, 4, True)]
    assert facts.numbers() == [2, 3] and facts.read().count() == 4
    assert all(r.kept for r in expire_snapshots(facts).collect()) and facts.numbers() == [2, 3]
    with pytest.raises(PermissionError):
        SnapshotTable(spark, facts.root, COMPLAINT).delete(2)


def test_customer_overview_and_open_complaints(spark):
    from ticketlake.plans import reports

    at = [dt.datetime(2025, 1, d, 12) for d in range(1, 6)]
    current = spark.createDataFrame([
        ("1", "X", "Billing", "Resolved", at[0], at[2], "call"), ("1", "X", "Network", None, at[1], None, "webform"),
        ("2", "X", None, "resolved", None, None, "call"), ("3", "gone", "Billing", "Resolved", at[3], at[0], "call"),
        ("4", None, "Billing", "Resolved", at[3], None, "social")],
        "complaint_id string, customer_id string, complaint_category string, resolution_status string, "
        "complaint_date timestamp_ntz, resolution_date timestamp_ntz, channel string")
    customers = spark.createDataFrame([("X", "n", "e"), ("Y", None, None)], "customer_id string, customer_name string, email string")
    assert {tuple(r[:5]) + (tuple(r.channels), r.top_category) for r in reports.customer_overview(customers, current).collect()} == {
        ("X", "n", "e", 3, 2, ("call", "webform"), "Billing"), ("Y", None, None, 0, 0, (), None)}
    got = {(r.day.day, r.channel): (r.opened, r.closed, r.open) for r in reports.daily_open_complaints(current).collect()}
    assert len(got) == 4 * 3 and got[1, "call"] == (1, 0, 1) and got[2, "call"] == (0, 0, 1) and got[3, "call"] == (0, 1, 0)
    assert got[4, "call"] == (1, 1, 0) and got[4, "webform"] == (0, 0, 1) and got[4, "social"] == (0, 0, 0)
