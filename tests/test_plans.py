"""Plan shape: no Python UDFs, no cartesian products, filters and pruning reach the scans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from staffline import config, jobs
from staffline.plans import headcount as hc
from staffline.plans import models, workforce
from staffline.plans.compensation import Statement
from staffline.sources.tables import hr_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_statement_stays_in_the_jvm(spark, data_root):
    df = jobs.compensation_statement(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "EvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text


def test_payroll_scan_is_pruned_and_filtered(spark, data_root):
    s = Statement(hr_tables(spark, os.path.join(data_root, "sf0.001")), config.STATEMENT_AS_OF)
    text = plan_text(s.classify_payments)
    scan = [line for line in text.splitlines() if "payroll_entries" in line and "FileScan" in line][0]
    assert "payment_day_dt" in scan.split("PushedFilters")[1]
    schema = scan.split("ReadSchema: ")[1]
    assert "entry_ts" not in schema


def test_movement_has_no_python_and_no_cartesian(spark, data_root):
    text = plan_text(jobs.headcount_movement(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in text and "CartesianProduct" not in text


def test_statement_reads_payroll_once(spark, data_root):
    df = jobs.compensation_statement(spark, os.path.join(data_root, "sf0.001"))
    scans = [line for line in plan_text(df).splitlines() if "FileScan" in line and "payroll_entries" in line]
    assert len(scans) == 1


def test_movement_plan_stays_small(spark, data_root):
    df = jobs.headcount_movement(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    # The diff is computed once; what remains are the person and position-kind aggregates and one join.
    assert text.count("Exchange ") <= 8
    assert "headcount_rows" not in text  # everything reads the checkpointed snapshot and diff


def test_hires_keep_only_the_columns_they_use(spark, data_root):
    m = jobs._movement(spark, os.path.join(data_root, "sf0.001"), hc.CAUSE_COLUMNS)
    assert set(m.stored.columns) == set(m._diff.schema["cur"].dataType.names) == set(hc.CAUSE_COLUMNS)
    assert not [c for c in m._diff.columns if c.startswith("p_")]


def test_total_income_reads_only_months_in_a_window(spark, data_root):
    text = plan_text(jobs.total_income(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in text.splitlines() if "FileScan" in line and "salary_months" in line][0]
    assert "GreaterThanOrEqual(mth_id" in scan and "LessThanOrEqual(mth_id" in scan


def test_rows_with_a_key_of_their_own_are_not_shuffled(spark, data_root):
    single, repeated = hc.by_repeated_key(hr_tables(spark, os.path.join(data_root, "sf0.001")).headcount_rows)
    assert "Exchange hashpartitioning" not in plan_text(single)
    assert single.groupBy("period_name", "assignment_id", "concat_key").count().where("count > 1").isEmpty()
    source = hr_tables(spark, os.path.join(data_root, "sf0.001")).headcount_rows
    assert single.count() + repeated.count() == source.count()


def test_whole_snapshot_rows_stay_out_of_the_months_join(spark, data_root):
    m = jobs._movement(spark, os.path.join(data_root, "sf0.001"))
    assert set(m._diff.schema["cur"].dataType.names) == set(hc.KIND_COLUMNS)


def test_whole_rows_get_their_causes_where_they_lie(spark, data_root):
    m = jobs._movement(spark, os.path.join(data_root, "sf0.001"))
    with hc._co_partition_on_subset(spark):
        lines = plan_text(m.movement(by_month=True)).splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "full_name" in line)
    join = next(i for i in range(scan, 0, -1) if "ShuffledHashJoin" in lines[i])
    assert "Bucketed: true" in lines[scan]
    assert not [line for line in lines[join:scan] if "Exchange" in line or "Sort " in line]


def test_reversal_rows_shuffle_no_whole_rows_for_callers(spark, data_root):
    text = plan_text(jobs.reversal_rows(spark, os.path.join(data_root, "sf0.001")).where("full_name is not null"))
    assert "FileScan" in text and "Exchange" not in text


@pytest.mark.parametrize("report", [jobs.payroll_bridge, jobs.payroll_by_department, jobs.headcount_rollup])
def test_many_sums_are_dealt_to_all_tasks(spark, data_root, report):
    assert "REPARTITION_BY_NUM" in plan_text(report(spark, os.path.join(data_root, "sf0.001")))


def test_reviews_and_assignments_are_not_broadcast(spark, data_root):
    t = hr_tables(spark, os.path.join(data_root, "sf0.001"))
    frame = models.risk_training_frame(t.headcount_rows, t.salary_months, t.salary_reviews, t.assignment_versions)
    joins = [line for line in plan_text(frame).splitlines() if "BroadcastHashJoin" in line]
    assert not [line for line in joins if "review_start_date" in line or "effective_start_date" in line]


def test_rollup_counts_people_before_it_unfolds_paths(spark):
    rows = [("2024-01", 1, "A / B / C", 1), ("2024-01", 1, "A / B / D", 1), ("2024-01", 1, "A! / B", 1), ("2024-01", 1, "A", 1),
            ("2024-01", 1, None, 1), ("2024-01", 2, "A / B / D", 1), ("2024-01", None, "A / B", 2)]
    stored = spark.createDataFrame(rows, "period_name string, party_id long, department_concat_hier string, hc int").select(
        "*", F.col("hc").cast("decimal(9,4)").alias("actual_headcount"), F.lit("факт").alias("data_type"))
    units = workforce.headcount_rollup(stored)
    assert {r.unit_path: (int(r.headcount), r.people) for r in units.collect()} == {
        None: (8, 2), "A": (6, 2), "A / B": (5, 2), "A / B / C": (1, 1), "A / B / D": (2, 2), "A!": (1, 1), "A! / B": (1, 1)}
    unfolded = [line for line in plan_text(units).splitlines() if "Generate explode" in line]
    assert unfolded and not [line for line in unfolded if "party_id" in line]
