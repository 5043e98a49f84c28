"""Typed schemas of the HR input tables.

Reading with an explicit schema keeps types stable (no inference) and lets the
Parquet reader prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
L = LongType()
D = DateType()
TS = TimestampNTZType()
MONEY = DecimalType(18, 2)
RATE = DecimalType(18, 8)
QTY = DecimalType(18, 4)
HEAD = DecimalType(9, 4)


def _struct(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


ASSIGNMENT_VERSIONS = _struct(
    ("assignment_id", L), ("effective_start_date", D), ("effective_end_date", D), ("login", S),
    ("person_id", L), ("party_id", L), ("full_name", S), ("assignment_number", S),
    ("assignment_status_type_id", L), ("assignment_status_name", S), ("main_asg_flag", S),
    ("position_id", L), ("business_group_id", L), ("business_group_name", S), ("legal_entity_id", L),
    ("legal_entity_name", S), ("job_id", L), ("job_name", S), ("contract_id", L), ("department_id", L),
    ("department_name", S), ("people_group_id", L), ("irc_flag", L), ("hire_date", D),
)

CONTRACT_VERSIONS = _struct(
    ("contract_id", L), ("effective_start_date", D), ("effective_end_date", D), ("reference", S),
    ("attribute_category", S), ("signed_date_text", S), ("planned_end_text", S),
)

SALARY_MONTHS = _struct(
    ("login", S), ("assignment_id", L), ("mth_id", L), ("from_day_dt", D), ("to_day_dt", D),
    ("universal_salary_amount", MONEY), ("salary_amount", MONEY), ("conversion_rate", RATE),
    ("rep_currency_id", S), ("main_rep_currency_id", S), ("user_conversion_type", S),
    ("rep_salary_rate", QTY), ("assignment_grade_id", L),
)

SALARY_REVIEWS = _struct(
    ("subject_login", S), ("review_start_date", D), ("status", S), ("salary_after_review_val", MONEY),
    ("bonus_absolute", MONEY), ("bonus_rsu", QTY),
)

PAYROLL_ENTRIES = _struct(
    ("assignment_id", L), ("payment_day_dt", D), ("amount", MONEY), ("currency_id", S),
    ("element_group_name", S), ("element_name", S), ("tax", S), ("entry_ts", TS),
)

MARKET_RATES = _struct(
    ("rate_type", S), ("from_currency_id", S), ("to_currency_id", S), ("conversion_day", D),
    ("conversion_day_to", D), ("rate", RATE),
)

CODE_VALUES = _struct(
    ("lookup_type", S), ("lookup_code", S), ("language", S), ("meaning", S), ("description", S),
    ("attribute1", S), ("start_date_active", D), ("end_date_active", D), ("enabled_flag", S),
)

VESTING_LINES = _struct(
    ("tranche_id", L), ("schedule_id", L), ("grant_id", L), ("holder_id", L), ("holder_login", S),
    ("entity_code", S), ("class_code", S), ("grant_price", QTY), ("grant_currency", S), ("grant_date", D),
    ("grant_status", S), ("declared", S), ("schedule_status", S), ("schedule_date_to", D), ("vest_date", D),
    ("units", QTY), ("deal_targets", ArrayType(L, True)),
)

LOAN_LINES = _struct(
    ("loan_id", L), ("person_id", L), ("loan_type_name", S), ("loan_contr_day_dt", D),
    ("additional_agreement_day_dt", D), ("loan_contract_number", S), ("loan_amount", MONEY),
    ("currency_id", S), ("loan_month", L), ("assignment_id", L), ("payment_num", L),
    ("saldo_main_amount", MONEY),
)

HEADCOUNT_ROWS = _struct(
    ("period_name", S), ("mth_id", L), ("mth_desc_us", S), ("mth_start_dt", D), ("mth_end_dt", D),
    ("year_id", L), ("party_id", L), ("login", S), ("full_name", S), ("assignment_id", L),
    ("position_id", L), ("position_name", S), ("position_num", S), ("bp_status_code", S),
    ("location_name_ru", S), ("assign_job_name", S), ("assign_staff_rate", HEAD), ("leaf_dep_name", S),
    ("dep_name_l2", S), ("department_concat_hier", S), ("segment1", S), ("segment1_name", S),
    ("actual_headcount", HEAD), ("bo_id", L), ("bp_list", S), ("data_type", S), ("is_maternity", L),
    ("is_intern", L), ("is_outstaff", L), ("status", S), ("insert_date", TS), ("cause", S),
    ("gl_actual_headcount_delta", HEAD), ("concat_key", S),
)

LEDGER_PERIODS = _struct(
    ("period_name", S), ("period_set_name", S), ("period_year", L), ("period_num", L), ("start_date", D),
    ("end_date", D), ("adjustment_period_flag", S), ("mth_id", L), ("mth_desc_us", S), ("year_id", L),
    ("application_id", L), ("closing_status", S), ("last_update_date", TS),
)

POSITION_STATUSES = _struct(
    ("assignment_id", L), ("position_id", L), ("bp_status_code", S), ("date_from", D), ("date_to", D),
)

REFRESH_LOG = _struct(("period_name", S), ("insert_date", TS))

TABLE_SCHEMAS: dict[str, StructType] = {
    "assignment_versions": ASSIGNMENT_VERSIONS,
    "contract_versions": CONTRACT_VERSIONS,
    "salary_months": SALARY_MONTHS,
    "salary_reviews": SALARY_REVIEWS,
    "payroll_entries": PAYROLL_ENTRIES,
    "market_rates": MARKET_RATES,
    "code_values": CODE_VALUES,
    "vesting_lines": VESTING_LINES,
    "loan_lines": LOAN_LINES,
    "headcount_rows": HEADCOUNT_ROWS,
    "ledger_periods": LEDGER_PERIODS,
    "position_statuses": POSITION_STATUSES,
}

# Column order of a headcount snapshot / movement row.
SNAPSHOT_COLUMNS: list[str] = [f.name for f in HEADCOUNT_ROWS.fields]
