"""The command-line entry: job discovery and one run written to Parquet."""

from __future__ import annotations

from ticketlake.__main__ import available, main


def test_every_entry_function_is_available():
    runs = available()
    assert {"fact_complaints_full", "load_all_feeds", "daily_replay_backfill", "verify_files"} <= set(runs)
    assert all(name[0] != "_" for name in runs)


def test_main_writes_a_run(spark, small, workdir):
    out = f"{workdir}/dim_agents"
    assert main(["dim_agents", small, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["agent_id", "agent_name", "experience_type", "state", "last_load_ts"]
