"""Approximate reports within their promised error; models against brute force and hold-out data."""

from __future__ import annotations

import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from staffline import jobs
from staffline.plans import headcount as hc
from staffline.plans import models
from staffline.sources.tables import hr_tables


def test_approx_distinct_people_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    approx = {(r.period_name, r.leaf_dep_name): r.people_approx
              for r in jobs.approx_distinct_people_by_department(spark, folder).collect()}
    src = hr_tables(spark, folder).headcount_rows
    exact = src.where("data_type IS NOT NULL AND data_type <> 'сторно' AND party_id IS NOT NULL") \
        .groupBy("period_name", "leaf_dep_name").agg(F.countDistinct("party_id").alias("n")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        assert abs(approx[(r.period_name, r.leaf_dep_name)] - r.n) <= 0.05 * r.n


def test_salary_percentiles_rank_within_tolerance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r.mth_id, r.main_rep_currency_id): r for r in jobs.approx_salary_percentiles(spark, folder).collect()}
    per_login = hr_tables(spark, folder).salary_months.groupBy("mth_id", "main_rep_currency_id", "login") \
        .agg(F.sum("salary_amount").alias("s")).where("s IS NOT NULL") \
        .groupBy("mth_id", "main_rep_currency_id").agg(F.collect_list("s").alias("values")).collect()
    assert len(per_login) == len(got)
    for r in per_login:
        values = sorted(r["values"])
        n = len(values)
        out = got[(r.mth_id, r.main_rep_currency_id)]
        assert out.logins == n
        for q, v in ((0.5, out.p50), (0.9, out.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_forecast_matches_least_squares(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    stored, _ = hc.prepare_snapshot(hr_tables(spark, folder).headcount_rows)
    fc = models.headcount_forecast(stored, history_months=24, horizon=12).collect()
    monthly = stored.where("data_type IS NOT NULL AND data_type <> 'сторно'").groupBy(
        "leaf_dep_name", "period_name").agg(F.sum("actual_headcount").alias("y")).collect()
    months = sorted({r.period_name for r in monthly})[-24:]
    by_dept: dict = {}
    for r in monthly:
        if r.period_name in months:
            by_dept.setdefault(r.leaf_dep_name, {})[r.period_name] = float(r.y or 0)
    for dept, series in by_dept.items():
        y = np.array([series.get(m, 0.0) for m in months])
        x = np.arange(-len(months) + 1, 1, dtype=float)
        slope, level = np.polyfit(x, y, 1)
        mine = sorted((r.horizon, r.forecast_headcount) for r in fc if r.leaf_dep_name == dept)
        assert len(mine) == 12
        for h, value in mine:
            assert abs(value - max(level + slope * h, 0.0)) < 1e-6


def test_risk_model_learns_a_planted_signal(spark):
    # Made-up panel for the test: interns leave far more often than staff.
    rng = random.Random(7)
    rows = []
    for person in range(3000):
        intern = float(rng.random() < 0.3)
        tenure = float(rng.randint(1, 40))
        for m in range(1, 9):
            p = 0.30 if intern else 0.02
            label = None if m == 8 else float(rng.random() < p)
            rows.append((person, f"u{person}", f"2024-{m:02d}", m, label, tenure + m, 1.0, intern, 0.0, 0.0, 1.0,
                         3.0, 11.0, 0.0, 0.0, 99.0, 1.0))
    cols = ["party_id", "login", "period_name", "m", "label"] + models.RISK_FEATURES
    frame = spark.createDataFrame(rows, cols)
    model, metrics = models.fit_termination_risk(frame, holdout_months=2)
    assert metrics["holdout_auc"] > 0.75
    scored = models.termination_risk(frame, model).collect()
    assert len(scored) == 3000 and all(0.0 <= r.termination_risk <= 1.0 for r in scored)
