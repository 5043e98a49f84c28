"""Generic operators against brute force on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from staffline.functions.columns import add_months_keep_month_end, normalize_spaces, parse_number_text
from staffline.operators.temporal import first_per_key, interval_join


def d(n: int) -> dt.date:
    return dt.date(2020, 1, 1) + dt.timedelta(days=n)


def test_interval_join_matches_brute_force(spark):
    rng = random.Random(3)
    intervals = []
    for k in ("a", "b", None):
        for _ in range(40):
            s = rng.randint(-100, 900)
            e = s + rng.choice([0, 1, 5, 40, 400, 5000])  # includes very long, open-like intervals
            intervals.append((k, d(s), d(e), rng.randint(1, 9)))
    intervals.append(("a", d(50), d(10), 5))  # inverted interval: matches nothing
    facts = [(i, rng.choice(["a", "b", "c", None]), d(rng.randint(-300, 1500))) for i in range(300)]
    fdf = spark.createDataFrame(facts, "id int, k string, day date")
    idf = spark.createDataFrame(intervals, "ik string, s date, e date, v int")
    for how, width in (("inner", 1), ("left", 1), ("inner", 12), ("left", 5)):
        got = sorted((r.id, r.v) for r in interval_join(fdf, "day", idf, "s", "e", [("k", "ik")], d(0), d(700),
                                                        how=how, bucket_months=width).collect())
        want = []
        for i, k, day in facts:
            hits = [v for ik, s, e, v in intervals if k is not None and ik == k and s <= day <= e]
            want += [(i, v) for v in hits] or ([(i, None)] if how == "left" else [])
        assert got == sorted(want, key=lambda x: (x[0], -1 if x[1] is None else x[1]))


def test_first_per_key_orders_nulls_last(spark):
    rows = [(1, d(2), "b"), (1, d(1), None), (1, d(1), "z"), (1, d(1), "c"), (2, d(5), None), (3, None, "x"),
            (3, d(9), "y")]
    df = spark.createDataFrame(rows, "k int, day date, ref string")
    got = {r.k: (r.day, r.ref) for r in first_per_key(df, ["k"], [F.col("day"), F.col("ref")],
                                                       ["k", "day", "ref"]).collect()}
    assert got == {1: (d(1), "c"), 2: (d(5), None), 3: (d(9), "y")}


def test_column_helpers(spark):
    rows = [("  Премия   разовая ", "12,5000", dt.date(2024, 2, 29)), ("Bonus", " 3.1 ", dt.date(2023, 1, 31)),
            ("x", "n/a", dt.date(2023, 1, 30)), (None, None, None)]
    df = spark.createDataFrame(rows, "name string, num string, day date")
    out = df.select(normalize_spaces(F.col("name")).alias("n"), parse_number_text(F.col("num")).alias("p"),
                    add_months_keep_month_end(F.col("day"), 12).alias("s")).collect()
    assert [r.n for r in out] == ["Премия разовая", "Bonus", "x", None]
    assert [None if r.p is None else float(r.p) for r in out] == [12.5, 3.1, None, None]
    assert [r.s for r in out] == [dt.date(2025, 2, 28), dt.date(2024, 1, 31), dt.date(2024, 1, 30), None]
