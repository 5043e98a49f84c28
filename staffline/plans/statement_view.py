"""Publishing the compensation statement under a name, with a description of every column."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.session import new_run_dir
from staffline.plans.windows import BASES, WINDOW_NUMBERS, suffix

_FIXED = {
    "login": "Employee login",
    "assignment_id": "Assignment id",
    "assignment_number": "Assignment number",
    "asg_salary": "Salary of the assignment on the report date, in the assignment currency",
    "asg_currency": "Currency of the assignment",
    "report_date": "Report date: the last day of the month before the run date",
    "asg_rate": "Staff rate of the assignment (1 = full time)",
    "asg_legal_entity_name": "Legal entity of the assignment",
    "asg_job_name": "Job of the assignment",
    "asg_contract_number": "Labour contract: number and signing date",
    "main_asg_flag": "Y for the employee's main assignment",
    "person_id": "Person id",
    "party_id": "Party id",
    "salary": "Monthly salary on the report date, in the main currency",
    "main_asg_currency": "Main currency of the employee",
    "vest_legal_entity_name": "Legal entity of the equity grant",
}
_COMPONENTS = {
    "salary": "salary",
    "bonus": "bonus pay",
    "piecerate": "piece-rate pay",
    "other": "other pay",
    "signup": "sign-up loans",
    "signup2": "two-year sign-up loans",
    "retention": "retention loans",
    "vest_le": "equity vesting of this legal entity",
    "vest": "equity vesting of all legal entities",
    "income": "total income",
}
_BASIS = {"eff": "rolling twelve months", "cal": "calendar year"}


def _window(n: int) -> str:
    return "the forward year" if n == 0 else f"past year {n}"


def column_comments() -> dict[str, str]:
    """Description of every statement column, generated from its name."""
    out = dict(_FIXED)
    for prefix, what in _COMPONENTS.items():
        for b in BASES:
            for n in WINDOW_NUMBERS:
                out[f"{prefix}_{b}_sum_{suffix(n)}"] = f"Sum of {what}, {_BASIS[b]}, {_window(n)}"
    for n in WINDOW_NUMBERS:
        out[f"scal_{suffix(n)}"] = f"First day of the calendar window, {_window(n)}"
        out[f"seff_beg_{suffix(n)}"] = f"First day of the rolling window, {_window(n)}"
        out[f"seff_end_{suffix(n)}"] = f"Last day of the rolling window, {_window(n)}"
    return out


TABLE_COMMENT = "Total compensation of active employees by legal entity, over past years and the forward year"


def _described(report: DataFrame) -> DataFrame:
    comments = column_comments()
    return report.select(*[report[c].alias(c, metadata={"comment": comments.get(c, "")}) for c in report.columns])


def publish_statement(report: DataFrame, name: str) -> DataFrame:
    """Registers ``report`` as a temporary view ``name`` whose columns carry comments."""
    _described(report).createOrReplaceTempView(name)
    return report.sparkSession.table(name)


def save_statement(report: DataFrame, table: str) -> DataFrame:
    """Saves ``report`` as the new catalog table ``table``; it and its columns carry comments."""
    spark = report.sparkSession
    _described(report).write.saveAsTable(table)
    spark.sql(f"COMMENT ON TABLE {table} IS '{TABLE_COMMENT}'")
    return spark.table(table)


def edition_name(name: str, as_of: dt.date) -> str:
    """The view that shows the statement of one run date, published under ``name``."""
    return f"{name}_{as_of:%Y%m%d}"


def publish_edition(report: DataFrame, name: str, as_of: dt.date) -> DataFrame:
    """Publishes the statement of run date ``as_of`` under ``name``, in place of what that shows.

    The rows are written to a table of their own before any name points to them, so
    readers see the old or the new statement whole. The edition stays readable under
    :func:`edition_name`; publishing a date again replaces that edition only. Tables of
    replaced editions are kept, since someone may still read them.
    """
    spark = report.sparkSession
    table = f"{edition_name(name, as_of)}_{uuid.uuid4().hex[:12]}"
    report.write.option("path", new_run_dir(spark, "statement_editions")).saveAsTable(table)
    comments = column_comments()
    quoted = {c: comments.get(c, "").replace("'", "\\'") for c in report.columns}
    columns = ", ".join(f"`{c}` COMMENT '{comment}'" for c, comment in quoted.items())
    for view in (edition_name(name, as_of), name):
        spark.sql(f"CREATE OR REPLACE VIEW {view} ({columns}) COMMENT '{TABLE_COMMENT}' AS SELECT * FROM {table}")
    return spark.table(name)


def edition_changes(spark: SparkSession, name: str, before: dt.date, after: dt.date) -> DataFrame:
    """Who was added or removed between two editions, or has another income of the last twelve months."""
    def incomes(as_of: dt.date, column: str) -> DataFrame:
        # The income repeats on every row of a login.
        return spark.table(edition_name(name, as_of)).groupBy("login").agg(
            F.max("income_eff_sum_1").alias(column), F.lit(True).alias(f"has_{column}"))

    both = incomes(before, "income_before").join(incomes(after, "income_after"), "login", "full_outer")
    change = (F.when(F.col("has_income_before").isNull(), "added").when(F.col("has_income_after").isNull(), "removed")
              .when(F.col("income_before").eqNullSafe(F.col("income_after")), "same").otherwise("changed"))
    return both.select("login", change.alias("change"), "income_before", "income_after")
