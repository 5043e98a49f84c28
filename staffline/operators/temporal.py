"""Effective-dated operators: point-in-time slices, top-1 per key, interval joins."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions.columns import lit_date


def valid_at(day: dt.date | Column, start: str, end: str) -> Column:
    """Row valid on ``day``: ``start <= day <= end`` (both ends inclusive)."""
    d = lit_date(day) if isinstance(day, dt.date) else day
    return (F.col(start) <= d) & (d <= F.col(end))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """The first row per key under ``order`` (ascending, NULLs last), as an aggregate.

    Uses ``min`` over a struct instead of a ranking window, so the work is
    combined map-side and a key with very many rows never lands whole in one
    task. ``order`` expressions are compared in turn; NULLs sort last.
    """
    parts = []
    for i, o in enumerate(order):
        parts += [o.isNull().alias(f"_n{i}"), o.alias(f"_o{i}")]
    payload = F.struct(*[F.col(c) for c in columns]).alias("_row")
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts, payload)).alias("_best"))
    return best.select(*keys, *[F.col("_best._row." + c).alias(c) for c in columns if c not in keys])


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def interval_join(
    facts: DataFrame,
    fact_date: str,
    intervals: DataFrame,
    start: str,
    end: str,
    keys: Sequence[tuple[str, str]],
    lo: dt.date,
    hi: dt.date,
    how: str = "inner",
    bucket_months: int = 1,
) -> DataFrame:
    """Joins each fact to the intervals of its key that contain its date.

    Long interval histories (daily rates, daily prices) share few keys, so a
    plain equi join would compare every fact with its key's whole history. Both
    sides are therefore bucketed by calendar month and the month joins the key.
    Buckets are clamped to ``[lo, hi]`` so open-ended intervals stay short; a
    fact or interval outside that range falls into an edge bucket, which keeps
    the result exact and only costs speed for such rows.

    ``keys`` pairs a fact column with an interval column. ``how`` is 'inner' or
    'left'. Interval columns other than the keys are appended to each fact.
    ``bucket_months`` widens the buckets for histories of long intervals.
    """
    lo_m = (lo.year * 12 + lo.month - 1) // bucket_months
    hi_m = (hi.year * 12 + hi.month - 1) // bucket_months

    def clamp(c: Column) -> Column:
        return F.least(F.greatest(F.floor(c / bucket_months).cast("int"), F.lit(lo_m)), F.lit(hi_m))

    ivals = intervals.withColumn(
        "_bucket",
        F.explode(F.sequence(clamp(_month_index(F.col(start))), clamp(_month_index(F.col(end))))),
    ).where(F.col(start) <= F.col(end))
    f = facts.withColumn("_fbucket", clamp(_month_index(F.col(fact_date))))
    fa, ia = f.alias("_f"), ivals.alias("_i")
    cond = F.col("_f._fbucket") == F.col("_i._bucket")
    for fk, ik in keys:
        cond = cond & (F.col("_f." + fk) == F.col("_i." + ik))
    cond = cond & (F.col("_i." + start) <= F.col("_f." + fact_date)) & (F.col("_f." + fact_date) <= F.col("_i." + end))
    ikeys = {ik for _, ik in keys}
    extra = [F.col("_i." + c).alias(c) for c in intervals.columns if c not in ikeys and c not in facts.columns]
    out = fa.join(ia, cond, how)
    return out.select(*[F.col("_f." + c).alias(c) for c in facts.columns], *extra)
