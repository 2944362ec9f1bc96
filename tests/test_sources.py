"""Readers on small files the tests write: header drift, CSV dialect, both JSON layouts, grids."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def _local(workdir: str) -> str:
    return workdir.removeprefix("file:")


ROWS = [
    {"complaint_id": "S1", "customerID": "CUS1", "agentID": None, "resolutionStatus": "None",
     "request_date": "2025-11-20T10:00:00.123456", "likes": 3},
    {"complaint_id": "S2", "customerID": "cus2 ", "agentID": "nan", "resolutionStatus": "Resolved",
     "request_date": None, "likes": 0},
]


def test_many_files_are_listed_by_few_tasks(spark, workdir):
    from ticketlake.sources.store import open_files

    tasks = 4 * spark.sparkContext.defaultParallelism
    paths = [f"{_local(workdir)}/many [{i}].txt" for i in range(max(tasks, 32) + 10)]
    for path in paths:
        _write(path, "x\n")
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        lines = open_files(spark, paths, kind="text")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert [s.numTasks for s in stages] == [tasks]
    assert lines.count() == len(paths)
