"""Hand-computed movement cases: one per cause, reversal and key quirk."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staffline.plans import headcount as hc
from staffline.sources.schemas import HEADCOUNT_ROWS, LEDGER_PERIODS, POSITION_STATUSES, SNAPSHOT_COLUMNS

MONTHS = {"2024-01": (dt.date(2024, 1, 1), dt.date(2024, 1, 31)), "2024-02": (dt.date(2024, 2, 1), dt.date(2024, 2, 29))}


def row(period, party, asg, key, hc_value="1", **kw):
    """One snapshot row made up for the test."""
    start, end = MONTHS[period]
    base = dict.fromkeys(SNAPSHOT_COLUMNS)
    base.update(period_name=period, mth_id=int(period.replace("-", "")), mth_desc_us=period, mth_start_dt=start,
                mth_end_dt=end, year_id=2024, party_id=party, assignment_id=asg, concat_key=key,
                position_id=asg * 10 if asg else 0, actual_headcount=None if hc_value is None else Decimal(hc_value),
                data_type="факт", is_intern=0, is_maternity=0, is_outstaff=0, bp_list="BP1",
                insert_date=dt.datetime(2024, 3, 1), leaf_dep_name="Dept")
    base.update(kw)
    return tuple(base[c] for c in SNAPSHOT_COLUMNS)


def ledger(spark):
    rows = []
    for i, (name, (start, end)) in enumerate(sorted(MONTHS.items()), start=1):
        rows.append((name, "Бухгалтерский", 2024, i, start, end, "N", int(name.replace("-", "")), name, 2024, 101,
                     "C", dt.datetime(2024, 3, 5)))
    rows.append(("2023-12", "Бухгалтерский", 2023, 12, dt.date(2023, 12, 1), dt.date(2023, 12, 31), "N", 202312,
                 "2023-12", 2023, 101, "C", dt.datetime(2024, 1, 5)))
    return spark.createDataFrame(rows, LEDGER_PERIODS)


@pytest.fixture(scope="module")
def movement(spark):
    rows = [
        # 1: unchanged person
        row("2024-01", 1, 101, "k1"), row("2024-02", 1, 101, "k1"),
        # 2: hire into a replacement post
        row("2024-02", 2, 102, "k2"),
        # 3: termination: last month's row vanishes and comes back as a reversal
        row("2024-01", 3, 103, "k3"),
        # 4: intern becomes staff on a new key
        row("2024-01", 4, 104, "k4a", is_intern=1), row("2024-02", 4, 104, "k4b", is_intern=0),
        # 5: transfer keeping the same budget positions (order and repeats do not matter)
        row("2024-01", 5, 105, "k5a", bp_list="A;B"), row("2024-02", 5, 105, "k5b", bp_list="B;A;A"),
        # 6: transfer with other budget positions
        row("2024-01", 6, 106, "k6a", bp_list="A"), row("2024-02", 6, 106, "k6b", bp_list="C"),
        # 7: headcount change on the same key
        row("2024-01", 7, 107, "k7", "1"), row("2024-02", 7, 107, "k7", "0.5"),
        # 8: manual load without a person, NULL assignment and key matched across months
        row("2024-01", None, None, None, "1"), row("2024-02", None, None, None, "2"),
        # 9: odd row: NULL data type this month counts as gone
        row("2024-01", 9, 109, "k9"), row("2024-02", 9, 109, "k9", "2", data_type=None),
    ]
    snap = spark.createDataFrame(rows, HEADCOUNT_ROWS)
    statuses = spark.createDataFrame([
        (102, 1020, "Replacement", dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
        (103, 1030, "New", dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
        (104, 1040, None, dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
    ], POSITION_STATUSES)
    stored, quarantine = hc.prepare_snapshot(snap)
    m = hc.Movement(stored, ledger(spark), statuses, hc.loaded_periods_of(snap))
    return m, {r.asDict()["period_name"] + "/" + str(r.party_id) + "/" + str(r.concat_key): r
               for r in m.movement().collect()}


def test_causes(movement):
    _, rows = movement
    feb = {k: r.cause for k, r in rows.items() if k.startswith("2024-02")}
    assert feb["2024-02/1/k1"] is None
    assert feb["2024-02/2/k2"] == "hire replacement"
    assert feb["2024-02/3/k3"] == "termination new"
    assert feb["2024-02/4/k4b"] == "intern_to_staff replacement"  # all matched codes NULL
    assert feb["2024-02/4/k4a"] == "intern_to_staff replacement"  # the cause covers the reversal too
    assert feb["2024-02/5/k5b"] == "transfer_with_budget"
    assert feb["2024-02/6/k6b"] == "transfer_without_budget"
    assert feb["2024-02/7/k7"] == "headcount_change"
    assert feb["2024-02/None/None"] is None  # manual loads get no cause by default
    assert feb["2024-02/9/k9"] == "termination"


def test_deltas_and_reversals(movement):
    _, rows = movement
    assert rows["2024-02/1/k1"].gl_actual_headcount_delta == Decimal("0")
    assert rows["2024-02/2/k2"].gl_actual_headcount_delta == Decimal("1")
    rev = rows["2024-02/3/k3"]
    assert (rev.data_type, rev.actual_headcount, rev.gl_actual_headcount_delta) == ("сторно", Decimal("0"),
                                                                                     Decimal("-1"))
    assert rev.mth_end_dt == dt.date(2024, 2, 29) and rev.mth_id == 202402
    assert rows["2024-02/7/k7"].gl_actual_headcount_delta == Decimal("-0.5")
    assert rows["2024-02/None/None"].gl_actual_headcount_delta == Decimal("1")  # NULL keys match
    # January's predecessor was never loaded: no deltas, no causes, no reversals.
    jan = [r for k, r in rows.items() if k.startswith("2024-01")]
    assert jan and all(r.gl_actual_headcount_delta is None and r.cause is None for r in jan)


def test_deltas_reconcile(movement):
    m, rows = movement
    feb = [r for k, r in rows.items() if k.startswith("2024-02")]
    closing = sum(r.actual_headcount for r in feb if r.data_type != "сторно")
    opening = sum(r.actual_headcount for k, r in rows.items() if k.startswith("2024-01"))
    assert sum(r.gl_actual_headcount_delta for r in feb) == closing - opening
    recon = hc.headcount_reconciliation(m, m.movement()).collect()
    assert [(r.period_name, r.gap) for r in recon] == [("2024-02", Decimal("0"))]


def test_person_lists(movement):
    m, _ = movement
    hires = {r.party_id for r in hc.hires(m).collect()}
    terms = {r.party_id for r in hc.terminations(m).collect()}
    trans = {r.party_id: r.cause for r in hc.transition_causes(m).collect()}
    assert hires == {2}
    assert terms == {3, 9}
    assert trans == {4: "intern_to_staff", 5: "transfer_with_budget", 6: "transfer_without_budget",
                     7: "headcount_change"}
    # Each person has at most one cause per period.
    causes = m.movement().where(F.col("party_id").isNotNull()).groupBy("period_name", "party_id") \
        .agg(F.countDistinct("cause").alias("n")).where("n > 1")
    assert causes.count() == 0


def test_manual_adjustments_opt_in(movement):
    m, _ = movement
    assert hc.manual_adjustments(m).count() == 0
    on = hc.manual_adjustments(m, enabled=True).collect()
    assert [(r.period_name, r.cause) for r in on] == [("2024-02", "manual_adjustment")]
    labelled = m.movement(manual_adjustments=True).where(F.col("party_id").isNull() & (F.col("period_name") == "2024-02"))
    assert [r.cause for r in labelled.collect()] == ["manual_adjustment"]


def test_conflicting_keys_are_quarantined(spark):
    rows = [row("2024-01", 1, 101, "k"), row("2024-01", 1, 101, "k"), row("2024-01", 2, 101, "k", "2")]
    stored, quarantine = hc.prepare_snapshot(spark.createDataFrame(rows, HEADCOUNT_ROWS))
    assert stored.count() == 0
    assert quarantine.count() == 2  # the exact repeat collapses; both variants are set aside


def test_source_labels(movement):
    m, _ = movement
    labelled = hc.with_source_labels(m.movement()).where(F.col("period_name") == "2024-02")
    got = {(r.party_id, r.cause_label) for r in labelled.collect() if r.party_id in (1, 2, 3, 6)}
    assert got == {(1, None), (2, "найм замена"), (3, "увольнение новый"), (6, "перевод без бюджетa")}
