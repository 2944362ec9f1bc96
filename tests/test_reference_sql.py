"""Every run over landed tables against its reference SQL, on the small and the odd tables.

The odd tables hold NULLs, repeated rows and repeated keys in every table.
"""

from __future__ import annotations

import pytest

from ticketlake import sqlcheck
from ticketlake.entrypoints import files, history, loads, models

RUNS = {}
for module in (models, files, loads, history):
    for name in sqlcheck.reference_names():
        if hasattr(module, name):
            RUNS[name] = getattr(module, name)


def test_every_reference_file_has_a_run():
    assert sorted(RUNS) == sqlcheck.reference_names()


@pytest.mark.parametrize("name", sorted(RUNS))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    problem = sqlcheck.diff(RUNS[name](spark, tables_dir), sqlcheck.reference_sql(name), tables_dir)
    assert problem is None, problem
