"""Operational reports over the HR tables: payroll volumes, data quality, loans,
equity outlook, salary statistics and cost by legal entity.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline import config
from staffline.functions.columns import lit_date, month_id, normalize_spaces, report_date
from staffline.operators.temporal import interval_join
from staffline.session import dealt

MONEY38 = "decimal(38,2)"


def pay_month(day: Column) -> Column:
    return month_id(day)


def payroll_monthly_totals(payroll_entries: DataFrame) -> DataFrame:
    """Entries, distinct assignments and amount per payment month, element group and currency.

    The distinct count is done in two aggregation levels (per assignment, then
    per group), both combined map-side, so a pooled assignment holding a large
    share of entries collapses to one row per month before the final shuffle.
    """
    keys = ["pay_month", "element_group_name", "currency_id"]
    per_assignment = (
        payroll_entries.withColumn("pay_month", pay_month(F.col("payment_day_dt")))
        .groupBy(*keys, "assignment_id")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("amount"))
    )
    return per_assignment.groupBy(*keys).agg(
        F.sum("entries").cast("long").alias("entries"),
        F.count("assignment_id").alias("assignments"),
        F.sum("amount").cast(MONEY38).alias("amount"),
    )


def classified_element_names(code_values: DataFrame) -> DataFrame:
    return (
        code_values.where(F.col("lookup_type").isin(list(config.PAYMENT_TYPE_LOOKUPS)))
        .select(F.col("description").alias("norm_name")).where(F.col("norm_name").isNotNull()).distinct()
    )


def unclassified_payment_elements(payroll_entries: DataFrame, code_values: DataFrame) -> DataFrame:
    """Bonus-group element names the classification does not recognise, with their volume."""
    bonus = payroll_entries.where(F.col("element_group_name") == config.BONUS_ELEMENT_GROUP) \
        .withColumn("norm_name", normalize_spaces(F.col("element_name")))
    per_name = bonus.groupBy("norm_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("amount").cast(MONEY38).alias("amount"),
        F.min("payment_day_dt").alias("first_day"),
        F.max("payment_day_dt").alias("last_day"),
    )
    return per_name.join(classified_element_names(code_values), "norm_name", "left_anti")


def fx_rate_coverage(market_rates: DataFrame) -> DataFrame:
    """Days on which a currency pair has no rate or conflicting rates.

    A sweep over interval boundaries cuts each pair's span into segments that
    every interval either covers whole or not at all. Only the segments with an
    issue are expanded into days, so long, well-covered histories stay cheap.
    """
    pair = ["rate_type", "from_currency_id", "to_currency_id"]
    rates = market_rates.where(F.col("rate_type") != config.SHARE_PRICE_RATE_TYPE).select(
        *pair, "conversion_day", "conversion_day_to", "rate").distinct()
    bounds = rates.select(*pair, F.col("conversion_day").alias("b")).unionByName(
        rates.select(*pair, F.date_add("conversion_day_to", 1).alias("b"))).distinct()
    seg = bounds.withColumn("_next", F.lead("b").over(Window.partitionBy(*pair).orderBy("b"))) \
        .where(F.col("_next").isNotNull()) \
        .select(*pair, F.col("b").alias("seg_start"), F.date_sub("_next", 1).alias("seg_end"))
    span = rates.agg(F.min("conversion_day").alias("lo"), F.max("conversion_day_to").alias("hi")).collect()[0]
    if span.lo is None:
        return seg.select(*pair, F.col("seg_start").alias("rate_day"), F.lit("missing").alias("issue"),
                          F.lit(0).cast("long").alias("rates")).where(F.lit(False))
    covered = interval_join(
        seg, "seg_start", rates.withColumnsRenamed({c: "_" + c for c in pair}),
        "conversion_day", "conversion_day_to", [(c, "_" + c) for c in pair], span.lo, span.hi, how="left")
    per_seg = covered.groupBy(*pair, "seg_start", "seg_end").agg(F.countDistinct("rate").alias("rates"))
    issues = per_seg.where(F.col("rates") != 1).withColumn(
        "issue", F.when(F.col("rates") == 0, F.lit("missing")).otherwise(F.lit("conflict")))
    return issues.select(
        *pair, F.explode(F.sequence("seg_start", "seg_end")).alias("rate_day"), "issue",
        F.col("rates").cast("long").alias("rates"))


def overlapping_assignment_versions(assignment_versions: DataFrame) -> DataFrame:
    """Pairs of distinct versions of one assignment whose validity intervals overlap.

    Every overlapping pair shares the later of its two start days. Each version
    is probed once, at its start month, against the versions of its assignment
    bucketed by the months they cover, so only nearby versions are compared,
    never every pair of an assignment's history.
    """
    # A version that ends before it starts covers no day.
    rows = assignment_versions.distinct().where(F.col("effective_start_date") <= F.col("effective_end_date"))
    ident = F.struct(*[F.col(c) for c in assignment_versions.columns])
    versions = rows.select("assignment_id", "effective_start_date", "effective_end_date", ident.alias("_id"))
    span = versions.agg(F.min("effective_start_date").alias("lo"), F.max("effective_start_date").alias("hi")) \
        .collect()[0]
    if span.lo is None:
        return versions.select("assignment_id", F.col("effective_start_date").alias("start_1"),
                               F.col("effective_end_date").alias("end_1"), F.col("effective_start_date").alias("start_2"),
                               F.col("effective_end_date").alias("end_2"), F.lit(0).cast("long").alias("overlap_days")
                               ).where(F.lit(False))
    probe = versions.select("assignment_id", F.col("effective_start_date").alias("s_v"),
                            F.col("effective_end_date").alias("e_v"), F.col("_id").alias("id_v"))
    build = versions.select(F.col("assignment_id").alias("_asg"), F.col("effective_start_date").alias("s_w"),
                            F.col("effective_end_date").alias("e_w"), F.col("_id").alias("id_w"))
    # Versions usually last years, so yearly buckets keep the expansion small.
    pairs = interval_join(probe, "s_v", build, "s_w", "e_w", [("assignment_id", "_asg")], span.lo, span.hi,
                          bucket_months=12)
    # Each unordered pair once: w starts first, or on the same day with the smaller identity.
    pairs = pairs.where((F.col("s_w") < F.col("s_v")) | ((F.col("s_w") == F.col("s_v")) & (F.col("id_w") < F.col("id_v"))))
    first = F.struct("s_w", "e_w") <= F.struct("s_v", "e_v")
    return pairs.select(
        "assignment_id",
        F.when(first, F.col("s_w")).otherwise(F.col("s_v")).alias("start_1"),
        F.when(first, F.col("e_w")).otherwise(F.col("e_v")).alias("end_1"),
        F.when(first, F.col("s_v")).otherwise(F.col("s_w")).alias("start_2"),
        F.when(first, F.col("e_v")).otherwise(F.col("e_w")).alias("end_2"),
        (F.datediff(F.least("e_v", "e_w"), F.greatest("s_v", "s_w")) + 1).cast("long").alias("overlap_days"),
    )


def outstanding_loan_balances(loan_lines: DataFrame) -> DataFrame:
    """Balances of each loan's latest repayment line, per loan type and currency.

    One aggregate per loan: the maximum of (payment number, balance) is the
    latest line with the largest balance; a NULL balance there means the loan
    does not count.
    """
    per_loan = loan_lines.groupBy("loan_id").agg(
        F.max(F.struct("payment_num", "saldo_main_amount")).alias("_last"),
        F.max("loan_amount").alias("principal"),
        F.max("loan_type_name").alias("loan_type_name"),
        F.max("currency_id").alias("currency_id"),
    ).where(F.col("_last.payment_num").isNotNull() & F.col("_last.saldo_main_amount").isNotNull())
    return per_loan.groupBy("loan_type_name", "currency_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("_last.saldo_main_amount").cast(MONEY38).alias("balance"),
        F.sum("principal").cast(MONEY38).alias("principal"),
    )


def review_salary_uplift(salary_reviews: DataFrame, salary_months: DataFrame) -> DataFrame:
    """Rise granted by each approved or announced review over the month before it starts."""
    reviews = salary_reviews.where(
        F.col("status").isin(config.REVIEW_APPROVED, config.REVIEW_ANNOUNCED)
        & F.col("salary_after_review_val").isNotNull()
    ).withColumn("_before_mth", month_id(F.add_months(F.trunc("review_start_date", "MM"), -1)))
    monthly = salary_months.groupBy("login", "mth_id").agg(F.sum("salary_amount").alias("salary_before"))
    joined = reviews.join(
        monthly, (reviews.subject_login == monthly.login) & (reviews._before_mth == monthly.mth_id), "left")
    before = F.col("salary_before").cast(MONEY38)
    uplift = F.when(before.isNotNull() & (before != 0),
                    F.round(F.col("salary_after_review_val") / before - 1, 6)).cast("decimal(38,6)")
    return joined.select("subject_login", "review_start_date", "status", "salary_after_review_val",
                         before.alias("salary_before"), uplift.alias("uplift"))


def salary_cost_by_legal_entity(salary_months: DataFrame, assignment_versions: DataFrame) -> DataFrame:
    """Monthly salary cost per legal entity and main currency, with assignment and employee counts."""
    versions = assignment_versions.distinct().select(
        F.col("assignment_id").alias("_asg"), "effective_start_date", "effective_end_date", "legal_entity_name")
    sm = salary_months.select("assignment_id", "login", "mth_id", "to_day_dt", "salary_amount",
                              "main_rep_currency_id")
    cond = ((sm.assignment_id == versions._asg) & (versions.effective_start_date <= sm.to_day_dt)
            & (sm.to_day_dt <= versions.effective_end_date))
    joined = sm.join(versions, cond, "left")
    return joined.groupBy("mth_id", "legal_entity_name", "main_rep_currency_id").agg(
        F.sum("salary_amount").cast(MONEY38).alias("cost"),
        F.countDistinct("assignment_id").alias("assignments"),
        F.countDistinct("login").alias("employees"),
    )


def approx_salary_percentiles(salary_months: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of per-login monthly salary, per month and currency."""
    per_login = salary_months.groupBy("mth_id", "main_rep_currency_id", "login").agg(
        F.sum("salary_amount").alias("salary")).where(F.col("salary").isNotNull())
    return per_login.groupBy("mth_id", "main_rep_currency_id").agg(
        F.count(F.lit(1)).alias("logins"),
        F.percentile_approx("salary", 0.5, accuracy).cast(MONEY38).alias("p50"),
        F.percentile_approx("salary", 0.9, accuracy).cast(MONEY38).alias("p90"),
    )


def upcoming_vesting_by_month(vesting_value: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected value of future vesting per month, equity entity and grant currency."""
    r = report_date(as_of)
    future = vesting_value.where(F.col("vest_date") > lit_date(r))
    return future.groupBy(month_id(F.col("vest_date")).alias("vest_month"), "vest_legal_entity_name",
                          "grant_currency").agg(
        F.sum("amount").cast("decimal(38,8)").alias("amount"),
        F.countDistinct("login").alias("employees"),
    )


def entity_currencies(main_assignments: DataFrame, assignment_details: DataFrame,
                      reporting_currency: DataFrame) -> DataFrame:
    """The legal entities of each employee's main assignments, with each of their main currencies."""
    main = main_assignments.where(F.col("main_asg_flag") == config.MAIN_FLAG_YES).select("assignment_id").distinct()
    entities = assignment_details.join(main, "assignment_id", "left_semi").select("login", "legal_entity_name")
    currencies = reporting_currency.select("login", "main_currency")
    return entities.join(currencies, "login").distinct()


def income_by_legal_entity(total_income: DataFrame, pairs: DataFrame) -> DataFrame:
    """Last past calendar and rolling year income per legal entity and main currency."""
    joined = pairs.join(total_income.select("login", "income_cal_sum_1", "income_eff_sum_1"), "login")
    return joined.groupBy("legal_entity_name", "main_currency").agg(
        F.countDistinct("login").alias("employees"),
        F.sum("income_cal_sum_1").cast(MONEY38).alias("income_cal_1"),
        F.sum("income_eff_sum_1").cast(MONEY38).alias("income_eff_1"),
    )


def payroll_by_department(payroll_entries: DataFrame, assignment_versions: DataFrame) -> DataFrame:
    """Monthly pay per department, element group and currency.

    Each entry is attributed to the department of its assignment's version
    valid on the payment day (every matching version when versions overlap,
    NULL when none). Entries are first summed per assignment, day, group and
    currency, so the pooled assignment collapses before the join.
    """
    daily = dealt(payroll_entries, "assignment_id", "payment_day_dt").groupBy(
        "assignment_id", "payment_day_dt", "element_group_name", "currency_id").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("amount"))
    versions = assignment_versions.select(
        F.col("assignment_id").alias("_asg"), "effective_start_date", "effective_end_date", "department_name",
    ).distinct()
    cond = ((daily.assignment_id == versions._asg) & (versions.effective_start_date <= daily.payment_day_dt)
            & (daily.payment_day_dt <= versions.effective_end_date))
    joined = daily.join(versions, cond, "left").withColumn("pay_month", pay_month(F.col("payment_day_dt")))
    return joined.groupBy("pay_month", "department_name", "element_group_name", "currency_id").agg(
        F.sum("entries").cast("long").alias("entries"),
        F.countDistinct("assignment_id").alias("assignments"),
        F.sum("amount").cast(MONEY38).alias("amount"),
    )


def payroll_bridge(payroll_entries: DataFrame) -> DataFrame:
    """What changed each month's payroll against the month before, per currency.

    Assignments newly paid (started), no longer paid (stopped), and paid more (raised) or
    less (lowered); closing = opening + their sum. Entries collapse per assignment and
    month first; each month's pay then also counts as the next month's opening, so months
    are compared by one aggregate instead of a join.
    """
    first = F.trunc("payment_day_dt", "MM")
    entries = payroll_entries.select("currency_id", "assignment_id", first.alias("month"), "amount")
    paid = dealt(entries, "assignment_id", "month").groupBy("currency_id", "assignment_id", "month").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY38).alias("pay"))
    none = F.lit(None).cast(MONEY38)
    now = paid.select("currency_id", "assignment_id", "month", F.col("pay").alias("now"), none.alias("before"))
    before = paid.select("currency_id", "assignment_id", F.add_months("month", 1).alias("month"), none.alias("now"),
                         F.col("pay").alias("before"))
    pairs = now.unionByName(before).groupBy("currency_id", "assignment_id", "month").agg(
        F.max("now").alias("now"), F.max("before").alias("before"))
    change = F.col("now") - F.col("before")

    def total(amount: Column, when: Column | None = None) -> Column:
        return F.coalesce(F.sum(amount if when is None else F.when(when, amount)), F.lit(0)).cast(MONEY38)

    return pairs.groupBy(month_id(F.col("month")).alias("pay_month"), "currency_id").agg(
        total(F.col("before")).alias("opening"),
        total(F.col("now"), F.col("before").isNull()).alias("started"),
        total(-F.col("before"), F.col("now").isNull()).alias("stopped"),
        total(change, change > 0).alias("raised"),
        total(change, change < 0).alias("lowered"),
        total(F.col("now")).alias("closing"),
    )


def pay_against_peers(main_assignments: DataFrame, assignment_details: DataFrame, assignment_salary: DataFrame) -> DataFrame:
    """Each current assignment's full-time pay against the median of its job and currency.

    The median is taken over whole cents, which doubles hold exactly; values are counted
    map-side, so a very common job is no hot spot.
    """
    jobs = assignment_details.join(main_assignments.select("assignment_id"), "assignment_id", "left_semi") \
        .select("assignment_id", "job_name").distinct()
    salaries = assignment_salary.where(
        F.col("asg_salary").isNotNull() & F.col("asg_currency").isNotNull() & (F.col("asg_rate") != 0))
    rows = jobs.join(salaries, "assignment_id").select(
        "assignment_id", "job_name", F.col("asg_currency").alias("currency_id"),
        F.round(F.col("asg_salary") / F.col("asg_rate"), 2).cast(MONEY38).alias("full_time_pay"))
    cents = F.percentile((F.col("full_time_pay") * 100).cast("long"), F.lit(0.5))
    peers = rows.groupBy("job_name", "currency_id").agg(
        F.count(F.lit(1)).alias("peers"), F.round(cents.cast("decimal(30,1)") / 100, 2).cast(MONEY38).alias("median_pay"))
    ratio = F.when(F.col("median_pay") != 0, F.round(F.col("full_time_pay") / F.col("median_pay"), 6))
    # Details name every job, if only by the no-data label.
    return rows.join(peers, ["job_name", "currency_id"]).select(
        "assignment_id", "job_name", "currency_id", "full_time_pay", "peers", "median_pay",
        ratio.cast("decimal(38,6)").alias("ratio"))


def compensation_budget(pairs: DataFrame, as_of: dt.date, salary_forecast: DataFrame, active_reviews: DataFrame,
                        convert_loans: DataFrame, convert_vesting: DataFrame, months: int = 12) -> DataFrame:
    """Expected pay of the coming months per legal entity and main currency.

    ``pairs`` comes from :func:`entity_currencies`; someone with several pairs counts whole
    under each. Every pair has a row for every month.
    """
    first = as_of.replace(day=1)
    days = [(first.year * 12 + first.month - 1 + i) for i in range(months)]
    month_ids = [m // 12 * 100 + m % 12 + 1 for m in days]
    parts = ("salary", "bonus", "signup", "vesting")

    def part(name: str, rows: DataFrame, month: Column, amount: str) -> DataFrame:
        sums = rows.withColumn("mth_id", month).where(F.col("mth_id").isin(month_ids)) \
            .groupBy("login", "mth_id").agg(F.sum(amount).cast("decimal(38,16)").alias("amount"))
        return sums.select("login", "mth_id", *[(F.col("amount") if p == name else F.lit(None).cast("decimal(38,16)")).alias(p)
                                                for p in parts])

    reviews = active_reviews.where(F.coalesce("bonus_rsu", F.lit(0)) == 0).withColumnRenamed("subject_login", "login")
    loans = convert_loans.where(F.col("loan_type").isin(config.LOAN_SIGNUP, config.LOAN_SIGNUP_TWO_YEAR))
    amounts = (
        part("salary", salary_forecast, F.col("mth_id"), "salary_amount")
        .unionByName(part("bonus", reviews, F.col("look_mth_id"), "bonus_absolute"))
        .unionByName(part("signup", loans, month_id(F.col("contract_day")), "amount"))
        .unionByName(part("vesting", convert_vesting, month_id(F.col("vest_date")), "amount"))
    )
    keys = ["mth_id", "legal_entity_name", "main_currency"]
    empty = pairs.select("legal_entity_name", "main_currency").distinct().select(
        F.explode(F.array(*[F.lit(m).cast("long") for m in month_ids])).alias("mth_id"), "legal_entity_name", "main_currency",
        *[F.lit(None).cast("decimal(38,16)").alias(p) for p in parts])
    sums = pairs.join(amounts, "login").select(*keys, *parts).unionByName(empty).groupBy(*keys).agg(
        *[F.round(F.coalesce(F.sum(p), F.lit(0)), 2).cast(MONEY38).alias(p) for p in parts])
    return sums.withColumn("total", sum((F.col(p) for p in parts[1:]), F.col(parts[0])).cast(MONEY38))
