"""Cases with values worked out by hand: tables stored as folders, loans, conversion, month ends, forecasts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal, localcontext

from pyspark.sql import functions as F

from staffline import config, jobs
from staffline.plans import insights, models
from staffline.plans.compensation import Statement
from staffline.plans.headcount import _position_kinds
from staffline.sources.tables import hr_tables


def test_streams_read_tables_stored_as_folders(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{source}/payroll_entries.parquet").repartition(3).write.parquet(f"{scratch}/payroll_entries.parquet")
    single, folder = (jobs.ingest_payroll_entries(spark, d).count() for d in (source, scratch))
    assert single == folder > 0
    single, folder = ({tuple(r) for r in jobs.stream_payroll_monthly_totals(spark, d).collect()} for d in (source, scratch))
    assert single == folder and single


def _statement(spark, source):
    return Statement(hr_tables(spark, source), config.STATEMENT_AS_OF)


def test_loan_lines_that_differ_in_contract_number_are_one_loan(spark, odd_dir):
    statement = _statement(spark, odd_dir)
    loans = statement.eligible_loans
    assert loans.count() == loans.select("assignment_id", "loan_id", "loan_type", "contract_day", "loan_amount", "currency_id").distinct().count()


def test_large_amounts_convert_exactly(spark, odd_dir):
    statement = _statement(spark, odd_dir)
    rate = statement.distinct_fx_rates.where("from_currency_id != to_currency_id and conversion_day <= '2026-11-30' and conversion_day_to >= '2026-11-30'").first()
    day = dt.date(2026, 11, 30)
    amount = Decimal("5000000000.1234567891")
    row = [(amount, rate.from_currency_id, rate.to_currency_id, rate.rate_type)]
    loans = spark.createDataFrame(row, "amount decimal(38,10), currency_id string, main_currency string, conversion_type string")
    got = {r.amount for r in statement._convert(loans, "amount", "currency_id", day, "decimal(19,10)", "decimal(38,18)").collect()}
    with localcontext(prec=60):
        assert amount * rate.rate in got


def test_position_kind_uses_the_periods_month_end(spark):
    moves = spark.createDataFrame([("2024-02", 1, 7, 9, dt.date(2024, 5, 31))], "period_name string, party_id long, assignment_id long, position_id long, mth_end_dt date")
    statuses = spark.createDataFrame([(7, 9, "Replacement", dt.date(2024, 2, 1), dt.date(2024, 2, 29)), (7, 9, "New", dt.date(2024, 5, 1), dt.date(2024, 5, 31))], "assignment_id long, position_id long, bp_status_code string, date_from date, date_to date")
    assert [r.position_kind for r in _position_kinds(moves, statuses).collect()] == [config.POSITION_REPLACEMENT]


def test_versions_that_end_before_they_start_overlap_nothing(spark, odd_dir):
    some = hr_tables(spark, odd_dir).assignment_versions.where("effective_start_date is not null").limit(1)
    span = [(dt.date(2024, 1, 1), dt.date(2024, 12, 31)), (dt.date(2024, 6, 1), dt.date(2024, 5, 1))]
    rows = [some.withColumn("assignment_id", F.lit(1).cast("long")).withColumn("effective_start_date", F.lit(a)).withColumn("effective_end_date", F.lit(b)) for a, b in span]
    assert insights.overlapping_assignment_versions(rows[0].union(rows[1])).count() == 0


def test_forecast_covers_rows_without_department_and_all_months(spark):
    rows = [(None, f"{2020 + m // 12}-{m % 12 + 1:02d}", Decimal(m + 1), "ACTUAL") for m in range(36)]
    stored = spark.createDataFrame(rows, "leaf_dep_name string, period_name string, actual_headcount decimal(9,4), data_type string")
    first = models.headcount_forecast(stored).where("horizon = 1").first()
    assert abs(first.forecast_headcount - 37) < 1e-6 and first.leaf_dep_name is None
