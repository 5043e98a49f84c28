"""Assignment ingestion quarantine and the command-line entry point."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from staffline import jobs
from staffline.__main__ import available_jobs, main
from staffline.plans.statement_view import TABLE_COMMENT, save_statement
from staffline.sources.ingest import ASSIGNMENT_LEADING_COLUMNS, ingest_assignment_versions
from staffline.sources.schemas import ASSIGNMENT_VERSIONS


def version(asg, start, end, login="u1"):
    """One assignment version made up for the test."""
    row = dict.fromkeys(f.name for f in ASSIGNMENT_VERSIONS.fields)
    row.update(assignment_id=asg, effective_start_date=start, effective_end_date=end, login=login, person_id=1,
               party_id=1, assignment_status_type_id=1, main_asg_flag="Y")
    return tuple(row[f.name] for f in ASSIGNMENT_VERSIONS.fields)


def test_assignment_ingest_quarantines_impossible_intervals(spark, scratch):
    d = dt.date
    rows = [version(1, d(2024, 1, 1), d(2024, 6, 30)), version(1, d(2024, 1, 1), d(2024, 6, 30)),
            version(2, d(2024, 5, 1), d(2024, 4, 1)), version(3, None, d(2024, 4, 1)), version(4, d(2024, 1, 1), None)]
    stored = ingest_assignment_versions(spark, spark.createDataFrame(rows, ASSIGNMENT_VERSIONS), f"{scratch}/a")
    assert stored.columns[:len(ASSIGNMENT_LEADING_COLUMNS)] == ASSIGNMENT_LEADING_COLUMNS
    assert [r.assignment_id for r in stored.collect()] == [1]
    quarantine = {r.assignment_id: r.reason for r in spark.read.parquet(f"{scratch}/a/quarantine").collect()}
    assert quarantine == {2: "start after end", 3: "missing effective_start_date", 4: "missing effective_end_date"}
    # A second load replaces the first.
    again = ingest_assignment_versions(spark, spark.createDataFrame(rows[2:], ASSIGNMENT_VERSIONS), f"{scratch}/a")
    assert again.count() == 0


def test_cli_lists_and_runs_jobs(spark, data_root, scratch, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "compensation_statement" in listed and "refresh_headcount" in listed
    assert set(listed) == set(available_jobs())
    out = f"{scratch}/report"
    assert main(["payroll_monthly_totals", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_cli_refreshes_one_store_again_and_again(spark, data_root, scratch):
    hr, store = os.path.join(data_root, "sf0.001"), f"{scratch}/headcount"
    options = ["--store", store, "--now", "2027-01-10"]
    assert main(["refresh_headcount", hr, *options, "--periods", "2024-01", "2024-02", "--out", f"{scratch}/first"]) == 0
    assert {r.period_name for r in spark.read.parquet(f"{scratch}/first").collect()} == {"2024-01", "2024-02"}
    assert main(["stale_periods", hr, *options, "--out", f"{scratch}/stale"]) == 0
    closed = jobs.latest_period_status(spark, hr).where("closing_status = 'C'").select("period_name")
    stale = {r.period_name for r in spark.read.parquet(f"{scratch}/stale").join(closed, "period_name").collect()}
    assert stale == {r.period_name for r in closed.collect()} - {"2024-01", "2024-02"}
    with pytest.raises(SystemExit):
        main(["payroll_monthly_totals", hr, "--store", store])


def test_cli_takes_the_run_date(spark, data_root, scratch):
    hr = os.path.join(data_root, "sf0.001")
    assert main(["window_header", hr, "--as-of", "2026-03-15", "--out", f"{scratch}/header"]) == 0
    want = jobs.window_header(spark, hr, dt.date(2026, 3, 15)).collect()
    assert spark.read.parquet(f"{scratch}/header").collect() == want != jobs.window_header(spark, hr).collect()


def test_saved_statement_keeps_its_descriptions(spark, scratch):
    report = spark.createDataFrame([("u1", 1)], "login string, assignment_id long")
    spark.sql(f"CREATE DATABASE saved LOCATION '{scratch}/saved'")
    assert save_statement(report, "saved.statement").collect() == report.collect()
    about = {r.col_name: r.data_type if r.col_name == "Comment" else r.comment
             for r in spark.sql("DESCRIBE TABLE EXTENDED saved.statement").collect()}
    assert about["login"] == "Employee login" and about["Comment"] == TABLE_COMMENT


def test_payroll_ingest_maps_empty_text_to_null(spark, scratch):
    from staffline.sources.ingest import ingest_payroll_entries, payroll_quarantine
    from staffline.sources.schemas import PAYROLL_ENTRIES

    d, ts = dt.date(2024, 3, 5), dt.datetime(2024, 3, 6, 10, 0)
    # Payroll lines made up for the test: blanks, a missing amount and untouched spacing.
    rows = [(1, d, 10, "", "Budgetary Control Bonus", " Премия  разовая ", "", ts),
            (2, d, None, "RUB", "", "x", "N", ts),
            (3, None, 5, "RUB", "g", "y", "Y", ts)]
    df = spark.createDataFrame([(a, b, None if c is None else Decimal(c), *rest) for a, b, c, *rest in rows],
                               PAYROLL_ENTRIES)
    df.coalesce(1).write.parquet(f"{scratch}/in/batch1")
    stored = ingest_payroll_entries(spark, f"{scratch}/in/*", f"{scratch}/store").collect()
    assert len(stored) == 1
    r = stored[0]
    assert (r.currency_id, r.tax, r.element_name) == (None, None, " Премия  разовая ")
    reasons = sorted(x.reason for x in payroll_quarantine(spark, f"{scratch}/store").collect())
    assert reasons == ["missing amount", "missing payment_day_dt"]
