"""Answers written by hand for reports and repairs, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from ticketlake.entrypoints import models
from ticketlake.operators import quality
from ticketlake.operators.profile import profile
from ticketlake.plans import marts, repairs, reports
from ticketlake.schemas import COMPLAINT, STG_AGENTS, STG_CUSTOMERS


def day(number: int) -> dt.datetime:
    return dt.datetime(2024, 1, number)


def complaint(key, customer="c1", agent="a1", category="Billing", status="Resolved", opened=day(5), closed=None,
              channel="call", loaded=day(9)):
    return (key, customer, agent, category, status, opened, closed, channel, loaded)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_details_are_those_known_when_the_complaint_was_made(spark):
    def customer(name, loaded, key="c1"):
        return (key, name, "f", None, None, f" {name}@X.org ", "street", loaded)

    customers = spark.createDataFrame([customer("old", day(3)), customer("new", day(7)), customer("new", day(8)),
                                       customer("alone", day(30), "c2")], STG_CUSTOMERS)
    agents = spark.createDataFrame([("a1", "Ann", "junior", "on", day(4)), ("a1", "Ann", "senior", "on", day(6))], STG_AGENTS)
    fact = spark.createDataFrame([
        complaint("before", opened=day(1)), complaint("between", opened=day(5)), complaint("at", opened=day(7)),
        complaint("undated", opened=None), complaint("later", "c2", None), complaint("unknown", "c3", "a3"),
        complaint("between", opened=day(5))], COMPLAINT)
    found = marts.complaints_point_in_time(fact, marts.dim_customers_history(customers), marts.dim_agents_history(agents))
    assert found.columns == [*COMPLAINT.fieldNames(), "customer_name", "gender", "email", "address",
                             "agent_name", "experience_type", "agent_state"]
    assert rows(found.select("complaint_id", "customer_name", "email", "experience_type")) == sorted([
        ("before", "old", "old@x.org", "junior"), ("between", "old", "old@x.org", "junior"),
        ("between", "old", "old@x.org", "junior"), ("at", "new", "new@x.org", "senior"), ("undated", None, None, None),
        ("later", "alone", "alone@x.org", None), ("unknown", None, None, None)], key=repr)


def test_labels_get_one_spelling_and_stay_then(spark):
    given = [("Net Work", "in progress"), ("net-work", "IN-PROGRESS"), ("net-work", "Closed"), ("", "closed"),
             (" ", "closed"), (None, None), ("Net  Work", "RESOLVED")]
    fact = spark.createDataFrame([complaint(str(i), category=c, status=s) for i, (c, s) in enumerate(given)], COMPLAINT)
    clean = repairs.standardize_labels(fact, repairs.label_spellings(fact))
    assert [(r.complaint_category, r.resolution_status) for r in clean.orderBy("complaint_id").collect()] == [
        ("net-work", "In-Progress"), ("net-work", "In-Progress"), ("net-work", "closed"), ("", "closed"),
        ("", "closed"), (None, None), ("net-work", "Resolved")]
    assert repairs.label_spellings(clean).isEmpty()


def test_profile_of_odd_columns(spark):
    df = spark.createDataFrame([("b", dt.date(2024, 1, 2), day(1), None), ("  ", None, day(2), None), ("", None, day(2), None),
                                (None, None, None, None)], "word string, `a.day` date, at timestamp_ntz, none string")
    assert rows(profile(df)) == [
        ("a.day", 4, 3, 0, 1, "2024-01-02", "2024-01-02"),
        ("at", 4, 1, 0, 2, "2024-01-01 00:00:00.000000", "2024-01-02 00:00:00.000000"),
        ("none", 4, 4, 0, 0, None, None), ("word", 4, 1, 2, 3, "", "b")]
    assert rows(profile(df.limit(0)))[3] == ("word", 0, 0, 0, 0, None, None)


def test_raw_table_profiles_match_plain_counts(spark, odd):
    found = {(r.table_name, r.column_name): r for r in models.profile_raw_tables(spark, odd).collect()}
    calls = models.Models(spark, odd).raw("call_logs").toPandas()
    for column in calls.columns.drop("source_file"):
        values, got = calls[column].dropna(), found["call_logs", column]
        assert (got.rows, got.nulls) == (len(calls), int(calls[column].isna().sum())), column
        assert abs(got.distinct_values - values.nunique()) <= max(1, 0.05 * values.nunique()), column


def test_current_versions_and_collisions(spark):
    fact = spark.createDataFrame([
        complaint("1", status="Backlog", loaded=day(1)), complaint("1", status="Resolved", loaded=day(2)),
        complaint("1", channel="social"), complaint("2"), complaint("2")], COMPLAINT)
    assert rows(marts.latest_complaint_versions(fact).select("complaint_id", "channel", "resolution_status")) == [
        ("1", "call", "Resolved"), ("1", "social", "Resolved"), ("2", "call", "Resolved")]
    assert rows(marts.cross_channel_id_collisions(fact)) == [("1", ["call", "social"], 3)]


def test_daily_intake_counts_rows_and_complaints(spark):
    fact = spark.createDataFrame([complaint("1"), complaint("1"), complaint("2"), complaint("3", channel="social")], COMPLAINT)
    assert rows(reports.daily_intake(fact)) == [
        (dt.date(2024, 1, 5), "call", 3, 2), (dt.date(2024, 1, 5), "social", 1, 1)]
