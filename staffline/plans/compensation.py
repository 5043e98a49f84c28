"""Total-compensation statement.

For every active employee the statement gathers salary, bonus, piece-rate and
other pay, sign-up and retention loans and equity vesting, converts each to the
employee's main currency and sums it over the report windows
(:mod:`staffline.plans.windows`). Each step is a property of
:class:`Statement`, built lazily, so a caller can take any intermediate report
or the whole 131-column statement, and Spark optimises the composed plan.

Where the source system behaves surprisingly, the statement keeps it: tied
main assignments multiply pay, payments convert at the report date while
vesting converts at the vest date and loans at the contract date, a missing
rate drops the row, and rounding happens per component and window.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline import config
from staffline.functions.columns import (
    add_months_keep_month_end,
    lit_date,
    month_id,
    month_id_start,
    normalize_spaces,
    parse_integer_text,
    parse_number_text,
    report_date,
    round_money,
)
from staffline.operators.temporal import first_per_key, interval_join, valid_at
from staffline.plans.windows import (
    HEADER_COLUMNS,
    Windows,
    report_windows,
    sum_columns,
    window_header,
    window_horizon,
)
from staffline.sources.tables import HrTables

MONEY38 = "decimal(38,2)"


def _lookup(code_values: DataFrame, lookup_type: str) -> DataFrame:
    return code_values.where(F.col("lookup_type") == lookup_type)


class Statement:
    """The compensation statement of one run date ``as_of`` over one set of HR tables."""

    def __init__(self, tables: HrTables, as_of: dt.date, materialize: bool = True):
        self.t = tables
        self.as_of = as_of
        self.r = report_date(as_of)
        self.materialize = materialize

    def _shared(self, df: DataFrame) -> DataFrame:
        """Writes an employee-level result that many branches reuse to the checkpoint folder.

        The statement reads the roster and the main currency in a dozen places;
        a reliable checkpoint computes them once, keeps each later plan small
        and survives the loss of an executor.
        """
        return df.checkpoint(eager=True) if self.materialize else df

    # ------------------------------------------------------------------
    # Windows
    # ------------------------------------------------------------------
    @cached_property
    def report_windows(self) -> DataFrame:
        return report_windows(self.t.ledger_periods, self.as_of)

    @cached_property
    def windows(self) -> Windows:
        return Windows.collect(self.report_windows)

    @property
    def window_horizon(self) -> DataFrame:
        return window_horizon(self.report_windows)

    @property
    def window_header(self) -> DataFrame:
        return window_header(self.report_windows)

    def _horizon(self) -> tuple[dt.date, dt.date] | None:
        lo, hi = self.windows.horizon()
        return None if lo is None else (lo, hi)

    def _in_horizon(self, day: Column) -> Column:
        h = self._horizon()
        if h is None:
            return F.lit(False)
        return (day >= lit_date(h[0])) & (day <= lit_date(h[1]))

    # ------------------------------------------------------------------
    # Roster
    # ------------------------------------------------------------------
    @cached_property
    def active_employees(self) -> DataFrame:
        av = self.t.assignment_versions
        logins = av.where(
            F.col("login").isNotNull()
            & (F.col("assignment_status_type_id") != config.TERMINATED_STATUS)
            & valid_at(self.r, "effective_start_date", "effective_end_date")
        ).select("login").distinct()
        excluded = _lookup(self.t.code_values, config.LOOKUP_EXCLUSION) \
            .where(F.col("attribute1") == config.EXCLUSION_SCOPE_ALL) \
            .select(F.col("lookup_code").alias("login")).where(F.col("login").isNotNull())
        return self._shared(logins.join(excluded, "login", "left_anti"))

    @cached_property
    def assignment_history(self) -> DataFrame:
        av = self.t.assignment_versions
        return (
            av.where(F.col("assignment_status_type_id") != config.TERMINATED_STATUS)
            .select("login", "assignment_id")
            .join(self.active_employees, "login", "left_semi")
            .distinct()
        )

    @cached_property
    def group_priority(self) -> DataFrame:
        cv = _lookup(self.t.code_values, config.LOOKUP_GROUP_PRIORITY)
        return (
            cv.select(parse_integer_text(F.col("lookup_code")).alias("business_group_id"),
                      parse_integer_text(F.col("attribute1")).alias("priority"))
            .where(F.col("business_group_id").isNotNull() & F.col("priority").isNotNull())
            .distinct()
        )

    @cached_property
    def first_contract(self) -> DataFrame:
        cv = self.t.contract_versions
        first = first_per_key(
            cv, ["contract_id"],
            [F.col("effective_start_date"), F.col("reference"), F.col("signed_date_text"),
             F.col("attribute_category")],
            ["contract_id", "effective_start_date", "reference", "signed_date_text", "attribute_category"],
        )
        signed = F.to_date(F.try_to_timestamp(F.col("signed_date_text"),
                                              F.lit(config.CONTRACT_TEXT_DATE_FORMAT)))
        date = F.when((F.col("attribute_category") == config.LABOUR_CONTRACT_CATEGORY) & signed.isNotNull(),
                      signed).otherwise(F.col("effective_start_date"))
        out = first.select("contract_id", F.col("reference").alias("contract_number"), date.alias("contract_date"))
        return out.withColumn("contract_label", F.concat_ws(
            "", F.lit(config.CONTRACT_LABEL_NUMBER_PREFIX), F.col("contract_number"),
            F.lit(config.CONTRACT_LABEL_DATE_PREFIX),
            F.date_format(F.col("contract_date"), config.CONTRACT_LABEL_DATE_FORMAT)))

    def _versions_at(self, day: dt.date) -> DataFrame:
        """Distinct assignment versions valid on ``day`` of active employees."""
        return (
            self.t.assignment_versions.where(valid_at(day, "effective_start_date", "effective_end_date"))
            .join(self.active_employees, "login", "left_semi")
            .distinct()
        )

    @cached_property
    def assignment_details(self) -> DataFrame:
        nd = F.lit(config.NO_DATA_LABEL)
        rows = self._versions_at(self.r)
        return rows.join(self.first_contract.select("contract_id", "contract_label"), "contract_id", "left").select(
            "assignment_id", "login", "assignment_number", "person_id", "party_id",
            F.coalesce("contract_label", nd).alias("contract_label"),
            F.coalesce("legal_entity_name", nd).alias("legal_entity_name"),
            F.coalesce("job_name", nd).alias("job_name"),
            "legal_entity_id", "business_group_id",
        )

    @cached_property
    def main_assignments(self) -> DataFrame:
        rows = self._versions_at(self.r).where(F.col("assignment_status_type_id") != config.TERMINATED_STATUS)
        with_priority = rows.join(self.group_priority, "business_group_id", "left").withColumn(
            "priority", F.coalesce(F.col("priority"), F.lit(config.DEFAULT_GROUP_PRIORITY)).cast("long"))
        flagged_y = F.col("main_asg_flag") == config.MAIN_FLAG_YES
        # Lowest priority among a login's 'Y' rows, as an aggregate joined back:
        # combined map-side, and a login with very many rows is split by the skew join.
        best_per_login = with_priority.where(flagged_y).groupBy("login").agg(F.min("priority").alias("_best"))
        with_priority = with_priority.join(best_per_login, "login", "left")
        best = F.col("_best")
        return self._shared(with_priority.select(
            "login", "assignment_id", "person_id", "party_id", "position_id", "business_group_id", "priority",
            F.when(flagged_y & (F.col("priority") == best), config.MAIN_FLAG_YES)
            .otherwise(config.MAIN_FLAG_NO).alias("main_asg_flag"),
        ))

    @cached_property
    def assignment_salary(self) -> DataFrame:
        sm = self.t.salary_months.where(valid_at(self.r, "from_day_dt", "to_day_dt"))
        return sm.select("assignment_id", F.col("universal_salary_amount").alias("asg_salary"),
                         F.col("rep_currency_id").alias("asg_currency"), F.col("rep_salary_rate").alias("asg_rate"))

    # ------------------------------------------------------------------
    # Currency and reviews
    # ------------------------------------------------------------------
    @cached_property
    def distinct_fx_rates(self) -> DataFrame:
        return self.t.market_rates.where(F.col("rate_type") != config.SHARE_PRICE_RATE_TYPE).select(
            "rate_type", "from_currency_id", "to_currency_id", "conversion_day", "conversion_day_to", "rate",
        ).distinct()

    @cached_property
    def active_reviews(self) -> DataFrame:
        start = F.col("review_start_date")
        t = lit_date(self.as_of)
        look = F.trunc(F.add_months(start, 2), "MM")
        return self.t.salary_reviews.where(
            (F.col("status") == config.REVIEW_ANNOUNCED) & (start <= t)
            & (t <= F.trunc(F.add_months(start, 3), "MM"))
        ).select("subject_login", look.alias("look_date"), month_id(look).alias("look_mth_id"),
                 "salary_after_review_val", "bonus_absolute", "bonus_rsu")

    @cached_property
    def reporting_currency(self) -> DataFrame:
        main = self.main_assignments.where(F.col("main_asg_flag") == config.MAIN_FLAG_YES) \
            .select("login", "assignment_id")
        sal = self.t.salary_months.where(valid_at(self.r, "from_day_dt", "to_day_dt")).select(
            "assignment_id", "rep_currency_id", "universal_salary_amount", "user_conversion_type")
        return self._shared(main.join(sal, "assignment_id").select(
            "login", "assignment_id", F.col("rep_currency_id").alias("main_currency"), "universal_salary_amount",
            F.coalesce("user_conversion_type", F.lit(config.DEFAULT_RATE_TYPE)).alias("conversion_type"),
        ))

    @cached_property
    def assignment_currency_map(self) -> DataFrame:
        rc = self.reporting_currency.select(
            "login", F.col("assignment_id").alias("main_assignment_id"), "main_currency", "conversion_type")
        return self.assignment_history.join(rc, "login").select(
            "assignment_id", "main_assignment_id", "main_currency", "login", "conversion_type").distinct()

    def _convert(self, df: DataFrame, amount: str, currency: str, on_day: dt.date | str,
                 amount_type: str, out_type: str) -> DataFrame:
        """Converts ``amount`` from ``currency`` into ``main_currency`` in one pass.

        Same-currency rows pass. Others take every rate of their rate type and
        pair valid on ``on_day`` (a fixed date or a date column); rows without a
        rate drop and overlapping rates duplicate them. The lookup key is NULL
        for same-currency rows, so one left join serves both kinds and the
        input plan is evaluated once.
        """
        rates = self.distinct_fx_rates.select(
            F.col("rate_type").alias("_rtype"), F.col("from_currency_id").alias("_rfrom"),
            F.col("to_currency_id").alias("_rto"), "conversion_day", "conversion_day_to", "rate")
        same = F.coalesce(F.col(currency) == F.col("main_currency"), F.lit(False))
        # Rows that need no rate (same currency, or no currency at all) get a key
        # no rate carries, spread over many values so they never gather in one task.
        no_rate = F.concat(F.lit("\u0001"), F.pmod(F.xxhash64(*df.columns), F.lit(4096)).cast("string"))
        lookup = F.when(~same & F.col(currency).isNotNull(), F.col(currency)).otherwise(no_rate)
        keyed = df.withColumn("_from", lookup).withColumn("_same", same)
        keys = [("conversion_type", "_rtype"), ("_from", "_rfrom"), ("main_currency", "_rto")]
        if isinstance(on_day, dt.date):
            at = rates.where(valid_at(on_day, "conversion_day", "conversion_day_to")) \
                .select("_rtype", "_rfrom", "_rto", "rate")
            cond = [F.col(a) == F.col(b) for a, b in keys]
            joined = keyed.join(at, cond[0] & cond[1] & cond[2], "left")
        else:
            h = self._horizon() or (self.r, self.r)
            joined = interval_join(keyed, on_day, rates, "conversion_day", "conversion_day_to", keys, h[0], h[1],
                                   how="left")
        # Whole and fractional part apart: one product of all digits would exceed a decimal's 38.
        scale = int(amount_type.rstrip(")").split(",")[1])
        exact = f"decimal(37,{scale + 8})"
        whole = F.when(F.col(amount) < 0, F.ceil(amount)).otherwise(F.floor(amount)).cast("decimal(19,0)")
        part = (F.col(amount) % 1).cast(f"decimal({scale + 1},{scale})")
        value = F.when(F.col("_same"), F.col(amount).cast(out_type)).otherwise(
            ((whole * F.col("rate")).cast(exact) + (part * F.col("rate")).cast(exact)).cast(out_type))
        return joined.where(F.col("_same") | F.col("rate").isNotNull()).withColumn(amount, value) \
            .select(*df.columns)

    # ------------------------------------------------------------------
    # Payments
    # ------------------------------------------------------------------
    @cached_property
    def payment_types(self) -> DataFrame:
        """Normalised element name -> payment type, from the classification lookups."""
        cv = self.t.code_values.where(F.col("lookup_type").isin(list(config.PAYMENT_TYPE_LOOKUPS)))
        mapping = F.create_map(*[x for k, v in config.PAYMENT_TYPE_LOOKUPS.items() for x in (F.lit(k), F.lit(v))])
        return cv.select(F.col("description").alias("element_key"),
                         mapping[F.col("lookup_type")].alias("payment_type")).where(
            F.col("element_key").isNotNull()).distinct()

    @cached_property
    def classify_payments(self) -> DataFrame:
        day = F.col("payment_day_dt")
        pe = self.t.payroll_entries.where(
            (F.col("element_group_name") == config.BONUS_ELEMENT_GROUP)
            & (F.col("tax") != config.EXCLUDED_TAX_CODE)
            & self._in_horizon(day) & (day <= lit_date(self.r))
        )
        # Pre-aggregate per assignment, day, element and currency before any
        # join, so the pooled assignment's many rows collapse map-side.
        daily = pe.groupBy("assignment_id", "payment_day_dt", normalize_spaces(F.col("element_name"))
                           .alias("element_key"), "currency_id").agg(F.sum("amount").alias("amount"))
        typed = daily.join(self.payment_types, "element_key")
        mapped = typed.join(self.assignment_currency_map.drop("main_assignment_id"), "assignment_id")
        keys = ["login", "assignment_id", "payment_day_dt", "payment_type", "currency_id", "main_currency",
                "conversion_type"]
        return mapped.groupBy(*keys).agg(F.sum("amount").cast(MONEY38).alias("amount"))

    @cached_property
    def convert_payments(self) -> DataFrame:
        conv = self._convert(self.classify_payments, "amount", "currency_id", self.r,
                             "decimal(19,2)", "decimal(38,10)")
        return conv.select("login", "payment_day_dt", "payment_type", "amount")

    @cached_property
    def forecast_bonus(self) -> DataFrame:
        bonus = self.active_reviews.where(F.coalesce(F.col("bonus_rsu"), F.lit(0)) == 0).select(
            F.col("subject_login").alias("login"), F.col("look_date").alias("payment_day_dt"),
            F.lit("bonus").alias("payment_type"), F.col("bonus_absolute").cast("decimal(38,10)").alias("amount"))
        return self.convert_payments.unionByName(bonus)

    @cached_property
    def payment_windows(self) -> DataFrame:
        w = self.windows
        day, amt, typ = F.col("payment_day_dt"), F.col("amount"), F.col("payment_type")
        cols = []
        for t in ("bonus", "piecerate", "other"):
            cols += w.sums(amt, day, t, when=(typ == t))
        return self.forecast_bonus.groupBy("login").agg(*cols)

    # ------------------------------------------------------------------
    # Salary
    # ------------------------------------------------------------------
    @cached_property
    def current_salary(self) -> DataFrame:
        sm = self.t.salary_months.where(valid_at(self.r, "from_day_dt", "to_day_dt"))
        value = F.col("universal_salary_amount") * F.coalesce(F.col("conversion_rate"), F.lit(1).cast("decimal(18,8)"))
        return sm.groupBy("login", "main_rep_currency_id").agg(round_money(F.sum(value)).alias("salary_amount"))

    @cached_property
    def salary_forecast(self) -> DataFrame:
        return self._forecast(self.t.salary_months)

    def _forecast(self, salary_months: DataFrame) -> DataFrame:
        monthly = salary_months.groupBy("login", "mth_id").agg(F.sum("salary_amount").alias("s"))
        rv = self.active_reviews.select(F.col("subject_login").alias("login"), "look_mth_id",
                                        "salary_after_review_val")
        joined = monthly.alias("m").join(
            rv.alias("r"), (F.col("m.login") == F.col("r.login")) & (F.col("r.look_mth_id") <= F.col("m.mth_id")),
            "left")
        return joined.select(
            F.col("m.login").alias("login"), F.col("m.mth_id").alias("mth_id"),
            F.coalesce(F.col("r.salary_after_review_val"), F.col("m.s")).cast(MONEY38).alias("salary_amount"),
            F.col("r.salary_after_review_val").alias("salary_after_review_val"),
        )

    @cached_property
    def salary_windows(self) -> DataFrame:
        return self._salary_sums(self.salary_forecast)

    def _active_salary_windows(self) -> DataFrame:
        """``salary_windows`` of active employees, from the months that lie in a window only."""
        bounds = self.windows.bounds.values()
        months = self.t.salary_months
        if bounds:
            first, last = min(s for s, _ in bounds), max(e for _, e in bounds)
            months = months.where(F.col("mth_id").between(first.year * 100 + first.month, last.year * 100 + last.month))
        return self._salary_sums(self._forecast(months.join(self.active_employees, "login", "left_semi")))

    def _salary_sums(self, forecast: DataFrame) -> DataFrame:
        month_start = month_id_start(F.col("mth_id"))
        return forecast.groupBy("login").agg(
            *self.windows.sums(F.col("salary_amount"), month_start, "salary", month_mode=True))

    # ------------------------------------------------------------------
    # Equity
    # ------------------------------------------------------------------
    @cached_property
    def price_intervals(self) -> DataFrame:
        cv = self.t.code_values
        fixed = _lookup(cv, config.LOOKUP_GRANT_PRICE).where(F.col("language") == "RU").select(
            F.col("attribute1").alias("class_code"), F.col("start_date_active").alias("start_date"),
            F.coalesce(F.col("end_date_active"), lit_date(config.OPEN_END)).alias("end_date"),
            parse_number_text(F.col("description")).alias("price"))
        quotes = self.t.market_rates.where(F.col("rate_type") == config.SHARE_PRICE_RATE_TYPE)
        # One row per trading day: bounded by the calendar, so the ordered
        # window over all days is cheap.
        days = quotes.select("conversion_day").distinct().withColumn(
            "_next", F.lead("conversion_day").over(Window.orderBy("conversion_day")))
        market = quotes.join(days, "conversion_day").select(
            F.col("conversion_day").alias("start_date"),
            F.coalesce(F.date_sub(F.col("_next"), 1), lit_date(config.LAST_QUOTE_END)).alias("end_date"),
            F.col("rate").cast("decimal(18,8)").alias("price"))
        classes = _lookup(cv, config.LOOKUP_CLASS_CODES).where(
            (F.col("language") == "US") & (F.col("attribute1") == config.MARKET_PRICED_CLASS_ATTRIBUTE)
        ).select(F.col("lookup_code").alias("class_code"))
        return fixed.unionByName(market.crossJoin(F.broadcast(classes)).select(
            "class_code", "start_date", "end_date", "price"))

    @cached_property
    def eligible_tranches(self) -> DataFrame:
        v = self.t.vesting_lines

        def clean(c: str) -> Column:
            col = F.col(c)
            ok = col.isNotNull()
            for marker in config.EXCLUDED_STATUS_MARKERS:
                ok = ok & ~col.contains(marker)
            return ok

        deals_ok = (F.col("deal_targets").isNull() | (F.size("deal_targets") == 0)
                    | F.exists("deal_targets", lambda x: x.isNull()))
        rows = v.where(
            self._in_horizon(F.col("vest_date")) & clean("grant_status") & clean("schedule_status")
            & (F.col("declared") == config.DECLARED_YES)
            & (F.col("schedule_date_to") == lit_date(config.OPEN_END)) & deals_ok
        ).withColumn("login", F.lower("holder_login"))
        return rows.join(self.active_employees, "login", "left_semi").select(
            "tranche_id", "login", "entity_code", "class_code", "grant_price", "grant_currency", "vest_date", "units")

    @cached_property
    def vesting_value(self) -> DataFrame:
        h = self._horizon() or (self.r, self.r)
        priced = interval_join(self.eligible_tranches, "vest_date",
                               self.price_intervals.withColumnRenamed("class_code", "_class"),
                               "start_date", "end_date", [("class_code", "_class")], h[0], h[1], how="left")
        value = F.when(
            F.col("grant_price").isNotNull(),
            F.greatest(F.coalesce(F.col("price"), F.lit(0)) - F.col("grant_price"), F.lit(0)) * F.col("units"))
        entities = _lookup(self.t.code_values, config.LOOKUP_EQUITY_ENTITIES).where(F.col("language") == "US") \
            .select(F.col("lookup_code").alias("entity_code"), F.col("meaning").alias("vest_legal_entity_name"))
        return (
            priced.withColumn("_value", value).join(entities, "entity_code", "left")
            .groupBy("login", "vest_legal_entity_name", "vest_date", "grant_currency")
            .agg(F.sum("_value").cast("decimal(38,8)").alias("amount"))
        )

    @cached_property
    def convert_vesting(self) -> DataFrame:
        rc = self.reporting_currency.select("login", "main_currency", "conversion_type")
        joined = self.vesting_value.join(rc, "login")
        conv = self._convert(joined, "amount", "grant_currency", "vest_date", "decimal(19,8)", "decimal(38,16)")
        return conv.select("login", "vest_legal_entity_name", "vest_date", "amount")

    @cached_property
    def vesting_entity_windows(self) -> DataFrame:
        return self.convert_vesting.groupBy("login", "vest_legal_entity_name").agg(
            *self.windows.sums(F.col("amount"), F.col("vest_date"), "vest_le"))

    @cached_property
    def vesting_total_windows(self) -> DataFrame:
        cols = sum_columns("vest_le")
        return self.vesting_entity_windows.groupBy("login").agg(
            *[F.sum(c).cast(MONEY38).alias(c.replace("vest_le_", "vest_")) for c in cols])

    # ------------------------------------------------------------------
    # Loans
    # ------------------------------------------------------------------
    @cached_property
    def eligible_loans(self) -> DataFrame:
        h = self._horizon()
        asg = (
            self.t.assignment_versions.where(
                valid_at(self.as_of, "effective_start_date", "effective_end_date")
                & (F.col("irc_flag") == config.LOAN_IRC_FLAG)
                & F.col("people_group_id").isin(*config.LOAN_PEOPLE_GROUPS))
            .join(self.active_employees, "login", "left_semi")
            .distinct()
            .select("assignment_id", "login", "assignment_status_name", "person_id")
        )
        # Only columns in use: lines of one loan may differ in the others.
        loan_cols = ["loan_id", "person_id", "loan_type_name", "loan_contr_day_dt", "additional_agreement_day_dt",
                     "loan_amount", "currency_id"]
        start_ok = (F.col("loan_contr_day_dt") >= lit_date(h[0])) if h else F.lit(False)
        loans = self.t.loan_lines.select(*loan_cols).where(
            (F.col("loan_type_name") != config.NO_DATA_LABEL) & start_ok).distinct()
        two_year = F.col("loan_type_name") == config.LOAN_SIGNUP_TWO_YEAR
        agreed = F.col("additional_agreement_day_dt").isNotNull()
        return asg.join(loans, "person_id").select(
            "assignment_id", "login", "assignment_status_name", "loan_id",
            F.when(two_year & ~agreed, F.lit(config.LOAN_SIGNUP)).otherwise(F.col("loan_type_name")).alias("loan_type"),
            F.when(two_year & agreed,
                   add_months_keep_month_end(F.col("loan_contr_day_dt"), config.LOAN_TWO_YEAR_SHIFT_MONTHS))
            .otherwise(F.col("loan_contr_day_dt")).alias("contract_day"),
            "loan_amount", "currency_id",
        )

    @cached_property
    def serviced_loans(self) -> DataFrame:
        lines = self.t.loan_lines.where(F.col("assignment_id").isNotNull()).select(
            "assignment_id", "loan_id", "payment_num", "saldo_main_amount")
        last = lines.groupBy("assignment_id", "loan_id").agg(F.max("payment_num").alias("payment_num"))
        top = lines.join(last, ["assignment_id", "loan_id", "payment_num"]) \
            .where(F.col("saldo_main_amount").isNotNull()).select("assignment_id", "loan_id")
        kept = self.eligible_loans.where(
            (F.col("assignment_status_name") != config.TERMINATED_STATUS_NAME)
            & F.col("loan_type").isin(config.LOAN_SIGNUP, config.LOAN_SIGNUP_TWO_YEAR, config.LOAN_RETENTION))
        return kept.join(top, ["assignment_id", "loan_id"]).select(*self.eligible_loans.columns)

    @cached_property
    def gross_up_loans(self) -> DataFrame:
        grossed = F.sum("loan_amount").cast("decimal(38,20)") / F.lit(config.LOAN_NET_RATIO).cast("decimal(2,2)")
        return self.serviced_loans.groupBy("contract_day", "loan_type", "currency_id", "assignment_id", "login") \
            .agg(F.round(grossed, 10).cast("decimal(38,10)").alias("amount"))

    @cached_property
    def convert_loans(self) -> DataFrame:
        rc = self.reporting_currency.select("login", "main_currency", "conversion_type")
        joined = self.gross_up_loans.join(rc, "login")
        conv = self._convert(joined, "amount", "currency_id", "contract_day", "decimal(19,10)", "decimal(38,18)")
        return conv.select("login", "loan_type", "contract_day", "amount")

    @cached_property
    def loan_windows(self) -> DataFrame:
        w = self.windows
        cols = []
        for loan_type, prefix in config.LOAN_TYPE_COLUMNS.items():
            cols += w.sums(F.col("amount"), F.col("contract_day"), prefix, when=F.col("loan_type") == loan_type,
                           zero_forward=(loan_type == config.LOAN_RETENTION))
        return self.convert_loans.groupBy("login").agg(*cols)

    # ------------------------------------------------------------------
    # Totals and the statement
    # ------------------------------------------------------------------
    INCOME_PARTS = ("salary", "bonus", "piecerate", "other", "signup", "signup2", "retention", "vest")

    def _parts_by_login(self) -> DataFrame:
        """All per-login window sums side by side, one row per active employee."""
        out = self.active_employees
        for df in (self._active_salary_windows(), self.payment_windows, self.loan_windows, self.vesting_total_windows):
            out = out.join(df, "login", "left")
        return out

    @staticmethod
    def _income_columns() -> list[Column]:
        cols = []
        for c in sum_columns("income"):
            parts = [F.coalesce(F.col(c.replace("income_", p + "_")), F.lit(0)) for p in Statement.INCOME_PARTS]
            total = parts[0]
            for p in parts[1:]:
                total = total + p
            cols.append(total.cast(MONEY38).alias(c))
        return cols

    @cached_property
    def total_income(self) -> DataFrame:
        return self._parts_by_login().select("login", *self._income_columns())

    def compensation_statement(self) -> DataFrame:
        """The 131-column statement: one row per main-assignment row x its details x vesting entity.

        Login-level sums repeat on every row of the login, so summing the
        statement over rows overcounts; take one row per login for totals.
        """
        zero = F.lit(0).cast(MONEY38)
        details = self.assignment_details.select(
            "assignment_id", "assignment_number", F.col("contract_label").alias("asg_contract_number"),
            F.col("legal_entity_name").alias("asg_legal_entity_name"), F.col("job_name").alias("asg_job_name"))
        a = self.main_assignments.select("login", "assignment_id", "main_asg_flag", "person_id", "party_id") \
            .join(details, "assignment_id", "left")
        sal = self.assignment_salary
        cur = self.current_salary.select("login", F.col("salary_amount").alias("salary"),
                                         F.col("main_rep_currency_id").alias("main_asg_currency"))
        logins = self._parts_by_login()
        ent = self.vesting_entity_windows
        header = F.broadcast(self.window_header)  # one row by construction
        rows = (
            a.join(sal, "assignment_id", "left").join(cur, "login", "left").join(logins, "login", "left")
            .join(ent, "login", "left").crossJoin(header)
        )

        def z(c: str) -> Column:
            return F.coalesce(F.col(c), zero).alias(c)

        cols = [
            "login", "assignment_id", "assignment_number", "asg_salary", "asg_currency",
            lit_date(self.r).alias("report_date"), "asg_rate", "asg_legal_entity_name", "asg_job_name",
            "asg_contract_number", "main_asg_flag", "person_id", "party_id", "salary", "main_asg_currency",
        ]
        cols += [z(c) for c in sum_columns("salary")]
        cols += [z(c) for b in ("eff", "cal") for t in ("bonus", "piecerate", "other")
                 for c in sum_columns(t) if f"_{b}_" in c]
        for t in ("signup", "signup2", "retention"):
            cols += [z(c) for c in sum_columns(t)]
        cols += ["vest_legal_entity_name"] + [z(c) for c in sum_columns("vest_le")]
        cols += [z(c) for c in sum_columns("vest")]
        cols += self._income_columns()
        cols += HEADER_COLUMNS
        return rows.select(*cols)
