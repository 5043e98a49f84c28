"""Each job against an independent DuckDB statement of its result."""

from __future__ import annotations

import os

import pytest
from compare import diff, duck, rows_of_duck, rows_of_spark
from registry import job, reference_sql

SQL = reference_sql()
# Small but complete tables, and the copy with NULLs, repeated rows and repeated keys.
CORE = ["compensation_statement", "headcount_movement", "refresh_headcount", "total_income",
        "payment_windows", "loan_windows", "vesting_total_windows", "movement_by_cause", "fx_rate_coverage"]


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    folder = odd_dir
    got = rows_of_spark(job(name)(spark, folder))
    want = rows_of_duck(duck(folder), SQL[name])
    assert not diff(got, want), diff(got, want)


@pytest.mark.parametrize("name", [n for n in CORE if n in SQL])
def test_matches_reference_at_smallest_scale(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    got = rows_of_spark(job(name)(spark, folder))
    want = rows_of_duck(duck(folder), SQL[name])
    assert not diff(got, want), diff(got, want)
