"""Packaged jobs: each reads the HR tables from a folder and returns one report.

Every function takes ``(spark, source_dir)`` and runs over the whole tables,
using the standard run dates of :mod:`staffline.config` unless given ``as_of`` or
``now``. Jobs that persist tables return what they stored; they write to the
folder ``store``, or without it to a fresh one under the cluster's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline import config
from staffline.plans import headcount as hc
from staffline.plans import refresh as rf
from staffline.plans import insights, models, workforce
from staffline.plans.compensation import Statement
from staffline.sources import ingest
from staffline.streaming import headcount as hc_stream
from staffline.streaming import payroll as pay_stream
from staffline.plans.statement_view import edition_changes, edition_name, publish_edition, save_statement
from staffline.plans.statement_view import publish_statement as publish
from staffline.session import new_run_dir, shared_dir, stored_once
from staffline.sources.schemas import REFRESH_LOG, SNAPSHOT_COLUMNS
from staffline.sources.tables import hr_tables


# --------------------------------------------------------------------------
# Headcount movement over every month present in the snapshot source
# --------------------------------------------------------------------------

def _movement(spark: SparkSession, source_dir: str, columns: tuple[str, ...] = tuple(SNAPSHOT_COLUMNS)) -> hc.Movement:
    """The movement of every month, with no more columns than a report needs.

    The de-duplicated snapshot is stored because several steps read it; a whole one by the movement itself.
    """
    t = hr_tables(spark, source_dir)
    if len(columns) < len(SNAPSHOT_COLUMNS):
        stored = stored_once(hc.narrow_snapshot(t.headcount_rows, columns), "snapshot")
    else:
        stored, _ = hc.prepare_snapshot(t.headcount_rows)
    return hc.Movement(stored, t.ledger_periods, t.position_statuses, hc.loaded_periods_of(t.headcount_rows))


def headcount_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    return _movement(spark, source_dir).movement()


def headcount_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    return hc.headcount_delta(_movement(spark, source_dir, hc.DELTA_COLUMNS))


def reversal_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return hc.reversal_rows(_movement(spark, source_dir))


def hires(spark: SparkSession, source_dir: str) -> DataFrame:
    return hc.hires(_movement(spark, source_dir, hc.CAUSE_COLUMNS))


def terminations(spark: SparkSession, source_dir: str) -> DataFrame:
    return hc.terminations(_movement(spark, source_dir, hc.CAUSE_COLUMNS))


def transition_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    return hc.transition_causes(_movement(spark, source_dir, hc.CAUSE_COLUMNS))


def manual_adjustments(spark: SparkSession, source_dir: str) -> DataFrame:
    return hc.manual_adjustments(_movement(spark, source_dir, hc.CAUSE_COLUMNS), enabled=False)


def replacement_suffix(spark: SparkSession, source_dir: str) -> DataFrame:
    return hc.replacement_suffix(_movement(spark, source_dir, hc.KIND_COLUMNS))


def person_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    stored, _ = hc.prepare_snapshot(hr_tables(spark, source_dir).headcount_rows)
    return hc.person_profile(stored)


def movement_by_cause(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _movement(spark, source_dir, hc.KIND_COLUMNS)
    return hc.movement_by_cause(m.movement())


def headcount_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _movement(spark, source_dir, hc.KIND_COLUMNS)
    return hc.headcount_reconciliation(m, m.movement())


def headcount_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    stored, _ = hc.prepare_snapshot(hr_tables(spark, source_dir).headcount_rows)
    return hc.headcount_by_department(stored)


def turnover_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _movement(spark, source_dir, (*hc.KIND_COLUMNS, "leaf_dep_name"))
    return hc.turnover_by_department(m, m.movement())


def hires_by_position_kind(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _movement(spark, source_dir, hc.KIND_COLUMNS)
    return hc.hires_by_position_kind(m, m.movement())


def employment_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    stored, _ = hc.prepare_snapshot(hr_tables(spark, source_dir).headcount_rows)
    return hc.employment_spells(stored)


def duplicate_snapshot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return hc.duplicate_snapshot_keys(hr_tables(spark, source_dir).headcount_rows)


def retention_by_hire_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    stored = hc.narrow_snapshot(hr_tables(spark, source_dir).headcount_rows, workforce.RETENTION_COLUMNS)
    return workforce.retention_by_hire_cohort(stored.checkpoint())


def snapshot_assignment_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    t = hr_tables(spark, source_dir)
    stored = hc.narrow_snapshot(t.headcount_rows, workforce.GAP_COLUMNS).checkpoint()
    return workforce.snapshot_assignment_gaps(stored, t.assignment_versions)


def department_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = hr_tables(spark, source_dir)
    stored = hc.narrow_snapshot(t.headcount_rows, workforce.TRANSFER_COLUMNS).checkpoint()
    return workforce.department_transfers(stored, t.ledger_periods, hc.loaded_periods_of(t.headcount_rows))


def headcount_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return workforce.headcount_rollup(hc.narrow_snapshot(hr_tables(spark, source_dir).headcount_rows, workforce.ROLLUP_COLUMNS))


def employment_record(spark: SparkSession, source_dir: str) -> DataFrame:
    return workforce.employment_record(hr_tables(spark, source_dir).assignment_versions)


def approx_distinct_people_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    return hc.approx_distinct_people_by_department(hr_tables(spark, source_dir).headcount_rows)


def previous_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return hc.previous_period(hr_tables(spark, source_dir).ledger_periods)


# --------------------------------------------------------------------------
# Refresh bookkeeping and the persisted store
# --------------------------------------------------------------------------

def _store(spark: SparkSession, store: str | None) -> rf.HeadcountStore:
    return rf.HeadcountStore(spark, store or new_run_dir(spark, "headcount"))


def latest_period_status(spark: SparkSession, source_dir: str, now: dt.datetime = config.REFRESH_NOW) -> DataFrame:
    return rf.latest_period_status(hr_tables(spark, source_dir).ledger_periods, now)


def _refresh_log(spark: SparkSession, store: str | None) -> DataFrame:
    return _store(spark, store).refresh_log() if store else spark.createDataFrame([], REFRESH_LOG)


def stale_periods(spark: SparkSession, source_dir: str, now: dt.datetime = config.REFRESH_NOW,
                  store: str | None = None) -> DataFrame:
    return rf.stale_periods(latest_period_status(spark, source_dir, now), _refresh_log(spark, store))


def periods_to_refresh(spark: SparkSession, source_dir: str, now: dt.datetime = config.REFRESH_NOW,
                       store: str | None = None) -> DataFrame:
    latest = latest_period_status(spark, source_dir, now)
    return rf.periods_to_refresh(latest, rf.stale_periods(latest, _refresh_log(spark, store)))


def record_refresh(spark: SparkSession, source_dir: str, now: dt.datetime = config.REFRESH_NOW,
                   store: str | None = None, periods: list[str] | None = None) -> DataFrame:
    """Marks periods (default: those due) as refreshed at ``now``; returns the stored log.

    On a lasting ``store`` only periods whose movement it holds are marked, since a refresh
    would pass over the others. Without one the log is that of a first, complete refresh.
    """
    if periods is None:
        periods = [r.period_name for r in periods_to_refresh(spark, source_dir, now, store).collect()]
    log = _store(spark, store)
    if store:
        written = log.periods_in(log.movement_table)
        periods = [p for p in periods if p in written]
    return log.record_refresh(periods, now)


def load_snapshot(spark: SparkSession, source_dir: str, now: dt.datetime = config.REFRESH_NOW,
                  store: str | None = None, periods: list[str] | None = None) -> DataFrame:
    return _store(spark, store).load_snapshot(hr_tables(spark, source_dir).headcount_rows, periods, loaded_at=now)


def refresh_headcount(spark: SparkSession, source_dir: str, now: dt.datetime = config.REFRESH_NOW,
                      store: str | None = None, periods: list[str] | None = None) -> DataFrame:
    """Refreshes the periods given, or those due since the last run on the same ``store``."""
    t = hr_tables(spark, source_dir)
    return rf.refresh_headcount(_store(spark, store), t.headcount_rows, t.ledger_periods, t.position_statuses, now, periods)


def headcount_movement_history(spark: SparkSession, source_dir: str, now: dt.datetime = config.REFRESH_NOW,
                               store: str | None = None, first: str | None = None, last: str | None = None) -> DataFrame:
    """The movement from period ``first`` to ``last`` as the refresh left it in ``store``.

    Without ``store`` a lasting one of this source is used. Only if it has no movement yet,
    every month of the source is refreshed first.
    """
    lasting = f"{shared_dir(spark)}/staffline/movement-{hashlib.sha1(source_dir.encode()).hexdigest()[:16]}"
    kept = _store(spark, store or lasting)
    if not kept.periods_in(kept.movement_table):
        t = hr_tables(spark, source_dir)
        periods = [r.period_name for r in hc.loaded_periods_of(t.headcount_rows).collect()]
        rf.refresh_headcount(kept, t.headcount_rows, t.ledger_periods, t.position_statuses, now, periods)
    return kept.movement_between(first, last)


# --------------------------------------------------------------------------
# Compensation statement, at the standard statement date
# --------------------------------------------------------------------------

def _statement(spark: SparkSession, source_dir: str, as_of: dt.date) -> Statement:
    return Statement(hr_tables(spark, source_dir), as_of)


def report_windows(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).report_windows


def window_horizon(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).window_horizon


def window_header(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).window_header


def active_employees(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).active_employees


def assignment_history(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).assignment_history


def group_priority(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).group_priority


def first_contract(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).first_contract


def assignment_details(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).assignment_details


def main_assignments(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).main_assignments


def assignment_salary(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).assignment_salary


def distinct_fx_rates(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).distinct_fx_rates


def active_reviews(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).active_reviews


def reporting_currency(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).reporting_currency


def assignment_currency_map(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).assignment_currency_map


def classify_payments(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).classify_payments


def convert_payments(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).convert_payments


def forecast_bonus(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).forecast_bonus


def payment_windows(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).payment_windows


def current_salary(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).current_salary


def salary_forecast(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).salary_forecast


def salary_windows(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).salary_windows


def price_intervals(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).price_intervals


def eligible_tranches(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).eligible_tranches


def vesting_value(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).vesting_value


def convert_vesting(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).convert_vesting


def vesting_entity_windows(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).vesting_entity_windows


def vesting_total_windows(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).vesting_total_windows


def eligible_loans(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).eligible_loans


def serviced_loans(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).serviced_loans


def gross_up_loans(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).gross_up_loans


def convert_loans(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).convert_loans


def loan_windows(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).loan_windows


def total_income(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).total_income


def compensation_statement(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    return _statement(spark, source_dir, as_of).compensation_statement()


def upcoming_vesting_by_month(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    s = _statement(spark, source_dir, as_of)
    return insights.upcoming_vesting_by_month(s.vesting_value, s.as_of)


def income_by_legal_entity(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    s = _statement(spark, source_dir, as_of)
    return insights.income_by_legal_entity(s.total_income, _entity_currencies(s))


def _entity_currencies(s: Statement) -> DataFrame:
    return insights.entity_currencies(s.main_assignments, s.assignment_details, s.reporting_currency)


def compensation_budget(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    """Expected pay of the twelve months from ``as_of`` on, per legal entity and main currency."""
    s = _statement(spark, source_dir, as_of)
    return insights.compensation_budget(_entity_currencies(s), as_of, s.salary_forecast, s.active_reviews,
                                        s.convert_loans, s.convert_vesting)


def pay_against_peers(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF) -> DataFrame:
    """Each current assignment's salary against the median of the same job and currency."""
    s = _statement(spark, source_dir, as_of)
    return insights.pay_against_peers(s.main_assignments, s.assignment_details, s.assignment_salary)


# --------------------------------------------------------------------------
# Operational reports
# --------------------------------------------------------------------------

def payroll_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.payroll_monthly_totals(hr_tables(spark, source_dir).payroll_entries)


def payroll_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.payroll_bridge(hr_tables(spark, source_dir).payroll_entries)


def payroll_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    t = hr_tables(spark, source_dir)
    return insights.payroll_by_department(t.payroll_entries, t.assignment_versions)


def unclassified_payment_elements(spark: SparkSession, source_dir: str) -> DataFrame:
    t = hr_tables(spark, source_dir)
    return insights.unclassified_payment_elements(t.payroll_entries, t.code_values)


def fx_rate_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.fx_rate_coverage(hr_tables(spark, source_dir).market_rates)


def overlapping_assignment_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.overlapping_assignment_versions(hr_tables(spark, source_dir).assignment_versions)


def outstanding_loan_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.outstanding_loan_balances(hr_tables(spark, source_dir).loan_lines)


def review_salary_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    t = hr_tables(spark, source_dir)
    return insights.review_salary_uplift(t.salary_reviews, t.salary_months)


def salary_cost_by_legal_entity(spark: SparkSession, source_dir: str) -> DataFrame:
    t = hr_tables(spark, source_dir)
    return insights.salary_cost_by_legal_entity(t.salary_months, t.assignment_versions)


def approx_salary_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.approx_salary_percentiles(hr_tables(spark, source_dir).salary_months)


# --------------------------------------------------------------------------
# Ingestion and streams over the table files of a folder
# --------------------------------------------------------------------------

def ingest_payroll_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.ingest_payroll_entries(spark, f"{source_dir}/payroll_entries.parquet*", new_run_dir(spark, "payroll_ingest"))


def ingest_assignment_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = hr_tables(spark, source_dir)
    return ingest.ingest_assignment_versions(spark, t.assignment_versions, new_run_dir(spark, "assignments"))


def stream_payroll_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return pay_stream.stream_payroll_monthly_totals(spark, f"{source_dir}/payroll_entries.parquet*", new_run_dir(spark, "payroll_totals"))


def stream_late_payroll_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    return pay_stream.stream_late_payroll_monitor(spark, f"{source_dir}/payroll_entries.parquet*", new_run_dir(spark, "late_payroll"))


def stream_headcount_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    t = hr_tables(spark, source_dir)
    return hc_stream.stream_headcount_movement(spark, f"{source_dir}/headcount_rows.parquet*", new_run_dir(spark, "headcount_stream"),
                                               t.ledger_periods, t.position_statuses)


# --------------------------------------------------------------------------
# Predictive reports
# --------------------------------------------------------------------------

def termination_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fits the termination-risk model on the history and scores the latest month."""
    t = hr_tables(spark, source_dir)
    stored, _ = hc.prepare_snapshot(t.headcount_rows)
    frame = models.risk_training_frame(stored, t.salary_months, t.salary_reviews, t.assignment_versions)
    frame = frame.checkpoint()  # reused by fitting, evaluation and scoring
    model, metrics = models.fit_termination_risk(frame)
    # The hold-out quality travels with the scores, so consumers can judge the run.
    return models.termination_risk(frame, model).withColumn(
        "holdout_auc", F.lit(metrics["holdout_auc"]).cast("double"))


def headcount_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    stored, _ = hc.prepare_snapshot(hr_tables(spark, source_dir).headcount_rows)
    return models.headcount_forecast(stored)


def publish_statement(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF,
                      table: str | None = None) -> DataFrame:
    """The statement with column comments: saved as the new ``table``, or else as a view of this session."""
    report = compensation_statement(spark, source_dir, as_of)
    return save_statement(report, table) if table else publish(report, "compensation_statement_view")


def republish_statement(spark: SparkSession, source_dir: str, as_of: dt.date = config.STATEMENT_AS_OF,
                        before: dt.date = config.EARLIER_STATEMENT, table: str | None = None) -> DataFrame:
    """Publishes the statement under the lasting name ``table``; returns whose income differs from ``before``'s edition.

    Without ``table`` the name is one of this source. The earlier edition is published
    first if it is missing.
    """
    name = table or f"compensation_statement_{hashlib.sha1(source_dir.encode()).hexdigest()[:10]}"
    if before != as_of and not spark.catalog.tableExists(edition_name(name, before)):
        publish_edition(compensation_statement(spark, source_dir, before), name, before)
    publish_edition(compensation_statement(spark, source_dir, as_of), name, as_of)
    return edition_changes(spark, name, before, as_of)
