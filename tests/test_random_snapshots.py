"""Random snapshots with awkward rows, checked against the SQL statement of the movement rules."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from compare import diff, duck, rows_of_duck, rows_of_spark

from pyspark.sql import functions as F

from staffline import config, jobs
from staffline.plans.compensation import Statement
from staffline.plans.headcount_sql import headcount_sql
from staffline.sources.schemas import HEADCOUNT_ROWS, LEDGER_PERIODS, POSITION_STATUSES, SNAPSHOT_COLUMNS
from staffline.sources.tables import hr_tables

MONTHS = [(2024, m) for m in range(1, 7)]


def month_bounds(y: int, m: int) -> tuple[dt.date, dt.date]:
    start = dt.date(y, m, 1)
    end = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1))
    return start, end


def random_tables(seed: int):
    """Snapshots, calendar and position statuses made up for the test."""
    rng = random.Random(seed)
    present = [ym for ym in MONTHS if ym != MONTHS[3] or seed % 2]  # sometimes a month is missing
    rows = []
    for y, m in present:
        start, end = month_bounds(y, m)
        name = f"{y}-{m:02d}"
        for _ in range(rng.randint(15, 30)):
            party = rng.choice([None, 1, 2, 3, 4, 5, 6, 7, 8])
            asg = rng.choice([None, 10, 11, 12, 13, 14])
            key = rng.choice([None, "a", "b", "c"])
            base = dict.fromkeys(SNAPSHOT_COLUMNS)
            base.update(
                period_name=name, mth_id=y * 100 + m, mth_desc_us=name, mth_start_dt=start, mth_end_dt=end,
                year_id=y, party_id=party, assignment_id=asg, concat_key=key,
                position_id=rng.choice([100, 101, 102]),
                actual_headcount=rng.choice([None, Decimal("0"), Decimal("0.5"), Decimal("1"), Decimal("1")]),
                data_type=rng.choice([None, "факт", "факт", "факт", "сторно"]),
                is_intern=rng.choice([0, 0, 1]), is_maternity=rng.choice([0, 0, 1]), is_outstaff=rng.choice([0, 1]),
                bp_list=rng.choice([None, "", "A", "A;B", "B;A;A", "C"]), leaf_dep_name=rng.choice([None, "X", "Y"]),
                insert_date=dt.datetime(2024, 7, 1), login=None if party is None else f"p{party}",
            )
            row = tuple(base[c] for c in SNAPSHOT_COLUMNS)
            rows.append(row)
            if rng.random() < 0.1:
                rows.append(row)  # an exact repeat
    ledger = []
    for i, (y, m) in enumerate(MONTHS, start=1):
        start, end = month_bounds(y, m)
        ledger.append((f"{y}-{m:02d}", "Бухгалтерский", y, m, start, end, "N", y * 100 + m, f"{y}-{m:02d}", y, 101,
                       "C", dt.datetime(2024, 8, 1)))
    statuses = [(a, p, rng.choice([None, "New", "replacement_x", "Vacant"]), dt.date(2024, 1, 1),
                 dt.date(2024, rng.randint(1, 6), 28)) for a in (10, 11, 12, 13, 14) for p in (100, 101, 102)]
    return rows, ledger, statuses


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_movement_matches_rules(spark, scratch, seed):
    rows, ledger, statuses = random_tables(seed)
    folder = f"{scratch}/tables"
    spark.createDataFrame(rows, HEADCOUNT_ROWS).coalesce(1).write.parquet(f"{folder}/headcount_rows.parquet")
    spark.createDataFrame(ledger, LEDGER_PERIODS).coalesce(1).write.parquet(f"{folder}/ledger_periods.parquet")
    spark.createDataFrame(statuses, POSITION_STATUSES).coalesce(1).write.parquet(
        f"{folder}/position_statuses.parquet")
    con = duck(folder, ["headcount_rows", "ledger_periods", "position_statuses"])
    sql = headcount_sql()
    for name in ("headcount_movement", "transition_causes", "replacement_suffix", "headcount_reconciliation",
                 "turnover_by_department", "employment_spells", "duplicate_snapshot_keys"):
        got = rows_of_spark(getattr(jobs, name)(spark, folder))
        want = rows_of_duck(con, sql[name])
        assert not diff(got, want), (name, diff(got, want))


def test_january_statement_has_no_window_one(spark, data_root):
    s = Statement(hr_tables(spark, os.path.join(data_root, "sf0.001")), dt.date(2027, 1, 10))
    cols = [c for c in s.payment_windows.columns if c.endswith("_sum_1")]
    totals = s.payment_windows.agg(*[F.sum(c) for c in cols]).collect()[0]
    assert all(v == 0 for v in totals)
    header = s.window_header.collect()[0]
    assert header.scal_1 is None and header.scal_2 == dt.date(2026, 1, 1)
    assert s.compensation_statement().where("income_cal_sum_1 <> 0").count() == 0
    assert config.STATEMENT_AS_OF.month != 1  # the packaged jobs use a date with all five windows
