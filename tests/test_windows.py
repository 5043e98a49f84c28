"""Report windows: January numbering, leap days, contiguity, header."""

from __future__ import annotations

import datetime as dt

from staffline.plans.windows import report_windows, window_header, window_horizon
from staffline.sources.schemas import LEDGER_PERIODS


def calendar(spark, years):
    rows = [(f"{y}-01", "Бухгалтерский", y, 1, dt.date(y, 1, 1), dt.date(y, 1, 31), "N", y * 100 + 1, "", y, 101,
             "C", None) for y in years]
    return spark.createDataFrame(rows, LEDGER_PERIODS)


def windows(spark, as_of, years=range(2018, 2030)):
    return {(r.year_nr, r.basis): (r.window_start, r.window_end)
            for r in report_windows(calendar(spark, years), as_of).collect()}


def test_mid_year(spark):
    w = windows(spark, dt.date(2026, 3, 15))
    assert w[(4, "eff")] == (dt.date(2022, 3, 1), dt.date(2023, 2, 28))
    assert w[(1, "cal")] == (dt.date(2026, 1, 1), dt.date(2026, 2, 28))
    assert w[(0, "cal")] == (dt.date(2026, 3, 1), dt.date(2026, 12, 31))
    assert w[(0, "eff")] == (dt.date(2026, 3, 1), dt.date(2027, 2, 28))
    assert sorted({n for n, _ in w}) == [0, 1, 2, 3, 4]


def test_january_shifts_numbers(spark):
    w = windows(spark, dt.date(2027, 1, 10))
    assert sorted({n for n, _ in w}) == [0, 2, 3, 4, 5]
    header = window_header(report_windows(calendar(spark, range(2018, 2030)), dt.date(2027, 1, 10))).collect()[0]
    assert header.scal_1 is None and header.seff_end_1 is None
    assert header.scal_2 == dt.date(2026, 1, 1)


def test_leap_day_counted_once(spark):
    w = windows(spark, dt.date(2025, 3, 15))  # R = 2025-02-28
    assert w[(2, "eff")] == (dt.date(2023, 3, 1), dt.date(2024, 2, 29))
    assert w[(1, "eff")] == (dt.date(2024, 3, 1), dt.date(2025, 2, 28))


def test_rolling_windows_are_contiguous(spark):
    w = windows(spark, dt.date(2025, 8, 20))
    eff = sorted(v for (n, b), v in w.items() if b == "eff")
    for (s1, e1), (s2, _) in zip(eff, eff[1:]):
        assert e1 + dt.timedelta(days=1) == s2


def test_no_forward_window_outside_calendar(spark):
    w = windows(spark, dt.date(2026, 3, 15), years=range(2018, 2026))
    assert 0 not in {n for n, _ in w}
    h = window_horizon(report_windows(calendar(spark, range(2018, 2026)), dt.date(2026, 3, 15))).collect()[0]
    assert h.horizon_end == dt.date(2025, 2, 28)  # 2026 is missing, so window 1 is too


def test_published_statement_describes_every_column(spark, data_root):
    import os

    from staffline import jobs
    from staffline.plans.statement_view import column_comments, publish_statement

    report = jobs.compensation_statement(spark, os.path.join(data_root, "sf0.001"))
    assert len(report.columns) == 131 and len(set(report.columns)) == 131
    view = publish_statement(report, "statement_under_test")
    described = {f.name: f.metadata.get("comment") for f in view.schema.fields}
    assert all(described[c] for c in report.columns)
    assert set(column_comments()) == set(report.columns)
    row = spark.sql("SELECT count(*) AS n FROM statement_under_test").collect()[0]
    assert row.n == report.count()
