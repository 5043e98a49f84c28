"""Column expressions shared by the reports.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffline import config


def lit_date(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def report_date(as_of: dt.date) -> dt.date:
    """R: the last day of the month before ``as_of``."""
    return as_of.replace(day=1) - dt.timedelta(days=1)


def month_id(c: Column) -> Column:
    """yyyymm number of a date."""
    return (F.year(c) * 100 + F.month(c)).cast("long")


def month_id_start(c: Column) -> Column:
    """First day of the month named by a yyyymm number."""
    return F.make_date((c / 100).cast("int"), (c % 100).cast("int"), F.lit(1))


def period_month_index(period_name: Column) -> Column:
    """Months since year 0 of a 'YYYY-MM' period name."""
    return F.substring(period_name, 1, 4).cast("int") * 12 + F.substring(period_name, 6, 2).cast("int")


def add_months_keep_month_end(c: Column, months: int) -> Column:
    """Month shift where the last day of a month maps to the last day of the target month."""
    shifted = F.add_months(c, months)
    return F.when(c == F.last_day(c), F.last_day(shifted)).otherwise(shifted)


def normalize_spaces(c: Column) -> Column:
    """Trim spaces and collapse runs of spaces to one; case is kept."""
    return F.regexp_replace(F.trim(c), " +", " ")


def empty_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def round_money(c: Column, scale: int = 2, precision: int = 38) -> Column:
    """Round half away from zero (decimal ``round``) and fix the result type."""
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


def null_safe_key_id(c: Column) -> Column:
    """Match-key form of an id: NULL reads as 0."""
    return F.coalesce(c, F.lit(0).cast("long"))


def null_safe_key_text(c: Column) -> Column:
    """Match-key form of a text key: NULL reads as a single space."""
    return F.coalesce(c, F.lit(" "))


def is_live(data_type: Column) -> Column:
    """A live headcount row has a data type that is not the reversal type."""
    return data_type.isNotNull() & (data_type != config.REVERSAL_DATA_TYPE)


def parse_number_text(c: Column, precision: int = 18, scale: int = 8) -> Column:
    """Number held as text, ',' or '.' as the decimal mark; bad text gives NULL."""
    return F.regexp_replace(F.trim(c), ",", ".").try_cast(f"decimal({precision},{scale})")


def parse_integer_text(c: Column) -> Column:
    """Integer held as text (spaces trimmed); NULL when it does not read as one."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.cast("long"))
