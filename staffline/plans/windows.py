"""Report windows of the compensation statement.

Four past years and one forward year, each on two bases:

* ``cal`` - the calendar year (cut at the report date R for the current year);
* ``eff`` - the twelve whole months ending with R's month of that year.

Window numbers are ``year(T) - Y + 1`` for past years and 0 for the forward
year, so in January the past windows are 2..5 and window 1 does not exist.
The window table has at most ten rows; its dates are turned into literals, so
facts are bucketed into windows by plain conditional sums that stay inside
whole-stage code generation and let the horizon filter reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline import config
from staffline.functions.columns import lit_date, report_date, round_money

BASES = ("eff", "cal")
WINDOW_NUMBERS = (0, 1, 2, 3, 4)  # shown in the statement; 0 is the forward year


def suffix(year_nr: int) -> str:
    return "01" if year_nr == 0 else str(year_nr)


def report_windows(ledger_periods: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per (year_nr, basis) with its first and last day."""
    r = report_date(as_of)
    m0 = as_of.replace(day=1)
    years = (
        ledger_periods.where(F.col("period_set_name") == config.MAIN_CALENDAR)
        .select(F.col("period_year").cast("int").alias("y")).where(F.col("y").isNotNull()).distinct()
    )
    jan1 = F.make_date(F.col("y"), F.lit(1), F.lit(1))
    r_lit = lit_date(r)
    past = years.where((jan1 > F.add_months(r_lit, -48)) & (jan1 <= r_lit))
    eff_end = F.last_day(F.make_date(F.col("y"), F.lit(r.month), F.lit(1)))
    past_rows = past.select(
        (F.lit(as_of.year) - F.col("y") + 1).cast("int").alias("year_nr"),
        F.array(
            F.struct(F.lit("cal").alias("basis"), jan1.alias("window_start"),
                     F.least(F.make_date(F.col("y"), F.lit(12), F.lit(31)), r_lit).alias("window_end")),
            F.struct(F.lit("eff").alias("basis"), F.add_months(F.trunc(eff_end, "MM"), -11).alias("window_start"),
                     eff_end.alias("window_end")),
        ).alias("w"),
    )
    fwd = years.where(F.col("y") == as_of.year).select(
        F.lit(0).alias("year_nr"),
        F.array(
            F.struct(F.lit("cal").alias("basis"), lit_date(m0).alias("window_start"),
                     lit_date(dt.date(as_of.year, 12, 31)).alias("window_end")),
            F.struct(F.lit("eff").alias("basis"), lit_date(m0).alias("window_start"),
                     F.date_sub(F.add_months(lit_date(m0), 12), 1).alias("window_end")),
        ).alias("w"),
    )
    return (
        past_rows.unionByName(fwd)
        .select("year_nr", F.explode("w").alias("w"))
        .select("year_nr", "w.basis", "w.window_start", "w.window_end")
    )


@dataclass(frozen=True)
class Windows:
    """The collected window table (at most ten rows) of one run date."""

    bounds: dict[tuple[int, str], tuple[dt.date, dt.date]]

    @staticmethod
    def collect(windows: DataFrame) -> Windows:
        rows = windows.collect()
        return Windows({(r.year_nr, r.basis): (r.window_start, r.window_end) for r in rows})

    def horizon(self) -> tuple[dt.date | None, dt.date | None]:
        eff = [v for (n, b), v in self.bounds.items() if b == "eff"]
        if not eff:
            return None, None
        return min(s for s, _ in eff), max(e for _, e in eff)

    def contains(self, year_nr: int, basis: str, day: Column) -> Column | None:
        b = self.bounds.get((year_nr, basis))
        if b is None:
            return None
        return (day >= lit_date(b[0])) & (day <= lit_date(b[1]))

    def holds_month(self, year_nr: int, basis: str, month_start: Column) -> Column | None:
        """The calendar month starting at ``month_start`` lies wholly inside the window."""
        b = self.bounds.get((year_nr, basis))
        if b is None:
            return None
        return (month_start >= lit_date(b[0])) & (F.last_day(month_start) <= lit_date(b[1]))

    def sums(self, amount: Column, day: Column, prefix: str, when: Column | None = None,
             month_mode: bool = False, zero_forward: bool = False) -> list[Column]:
        """``<prefix>_<basis>_sum_<n>`` aggregate columns, eff before cal, rounded to cents.

        A window that does not exist for this run date yields 0.
        """
        cols = []
        for basis in BASES:
            for n in WINDOW_NUMBERS:
                name = f"{prefix}_{basis}_sum_{suffix(n)}"
                cond = self.holds_month(n, basis, day) if month_mode else self.contains(n, basis, day)
                if cond is None or (zero_forward and n == 0):
                    cols.append(F.lit(0).cast("decimal(38,2)").alias(name))
                    continue
                if when is not None:
                    cond = cond & when
                cols.append(F.coalesce(round_money(F.sum(F.when(cond, amount))), F.lit(0).cast("decimal(38,2)"))
                            .cast("decimal(38,2)").alias(name))
        return cols


def sum_columns(prefix: str) -> list[str]:
    return [f"{prefix}_{b}_sum_{suffix(n)}" for b in BASES for n in WINDOW_NUMBERS]


def window_horizon(windows: DataFrame) -> DataFrame:
    eff = windows.where(F.col("basis") == "eff")
    return eff.agg(F.min("window_start").alias("horizon_start"), F.max("window_end").alias("horizon_end"))


HEADER_COLUMNS = (
    [f"scal_{suffix(n)}" for n in WINDOW_NUMBERS]
    + [f"seff_beg_{suffix(n)}" for n in WINDOW_NUMBERS]
    + [f"seff_end_{suffix(n)}" for n in WINDOW_NUMBERS]
)


def window_header(windows: DataFrame) -> DataFrame:
    """One row of the fifteen window dates; missing windows give NULL."""

    def pick(n: int, basis: str, col: str, name: str) -> Column:
        return F.max(F.when((F.col("year_nr") == n) & (F.col("basis") == basis), F.col(col))).alias(name)

    cols = (
        [pick(n, "cal", "window_start", f"scal_{suffix(n)}") for n in WINDOW_NUMBERS]
        + [pick(n, "eff", "window_start", f"seff_beg_{suffix(n)}") for n in WINDOW_NUMBERS]
        + [pick(n, "eff", "window_end", f"seff_end_{suffix(n)}") for n in WINDOW_NUMBERS]
    )
    return windows.agg(*cols)
