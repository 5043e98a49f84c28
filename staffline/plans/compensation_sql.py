"""Reference SQL (DuckDB dialect) for the compensation statement reports.

An independent, plain-SQL statement of what each report returns, used by the
tests to check the Spark plans. Each report is a chain of named common table
expressions over the raw tables (registered as views under their own names).
"""

from __future__ import annotations

import datetime as dt

from staffline.functions.columns import report_date

NUMBERS = (0, 1, 2, 3, 4)
BASES = ("eff", "cal")


def _sfx(n: int) -> str:
    return "01" if n == 0 else str(n)


def _bounds_cte() -> str:
    cols = []
    for n in NUMBERS:
        for b in BASES:
            cols.append(f"max(CASE WHEN year_nr = {n} AND basis = '{b}' THEN window_start END) AS s_{b}_{n}")
            cols.append(f"max(CASE WHEN year_nr = {n} AND basis = '{b}' THEN window_end END) AS e_{b}_{n}")
    return "SELECT " + ", ".join(cols) + " FROM report_windows"


def _window_sums(prefix: str, amount: str, day: str, cond: str = "TRUE", month: bool = False,
                 zero_forward: bool = False) -> str:
    out = []
    for b in BASES:
        for n in NUMBERS:
            name = f"{prefix}_{b}_sum_{_sfx(n)}"
            if zero_forward and n == 0:
                out.append(f"CAST(0 AS DECIMAL(38,2)) AS {name}")
                continue
            if month:
                inside = f"{day} >= wb.s_{b}_{n} AND last_day({day}) <= wb.e_{b}_{n}"
            else:
                inside = f"{day} BETWEEN wb.s_{b}_{n} AND wb.e_{b}_{n}"
            out.append(
                f"CAST(coalesce(round(sum(CASE WHEN {cond} AND {inside} THEN {amount} END), 2), 0) "
                f"AS DECIMAL(38,2)) AS {name}")
    return ",\n  ".join(out)


def _ctes(as_of: dt.date) -> dict[str, str]:
    r = report_date(as_of)
    m0 = as_of.replace(day=1)
    T, R, M0 = f"DATE '{as_of}'", f"DATE '{r}'", f"DATE '{m0}'"
    ty, rm = as_of.year, r.month
    c: dict[str, str] = {}
    c["years"] = ("SELECT DISTINCT CAST(period_year AS INTEGER) AS y FROM ledger_periods "
                  "WHERE period_set_name = 'Бухгалтерский' AND period_year IS NOT NULL")
    c["report_windows"] = f"""
SELECT CAST({ty} - y + 1 AS INTEGER) AS year_nr, 'cal' AS basis, make_date(y, 1, 1) AS window_start,
       least(make_date(y, 12, 31), {R}) AS window_end
FROM years WHERE make_date(y, 1, 1) > CAST({R} - INTERVAL 48 MONTH AS DATE) AND make_date(y, 1, 1) <= {R}
UNION ALL
SELECT CAST({ty} - y + 1 AS INTEGER), 'eff', CAST(make_date(y, {rm}, 1) - INTERVAL 11 MONTH AS DATE),
       last_day(make_date(y, {rm}, 1))
FROM years WHERE make_date(y, 1, 1) > CAST({R} - INTERVAL 48 MONTH AS DATE) AND make_date(y, 1, 1) <= {R}
UNION ALL
SELECT 0, 'cal', {M0}, DATE '{ty}-12-31' FROM years WHERE y = {ty}
UNION ALL
SELECT 0, 'eff', {M0}, CAST({M0} + INTERVAL 12 MONTH AS DATE) - 1 FROM years WHERE y = {ty}"""
    c["wb"] = _bounds_cte()
    c["window_horizon"] = ("SELECT min(window_start) AS horizon_start, max(window_end) AS horizon_end "
                           "FROM report_windows WHERE basis = 'eff'")
    hdr = ([f"max(CASE WHEN year_nr = {n} AND basis = 'cal' THEN window_start END) AS scal_{_sfx(n)}" for n in NUMBERS]
           + [f"max(CASE WHEN year_nr = {n} AND basis = 'eff' THEN window_start END) AS seff_beg_{_sfx(n)}"
              for n in NUMBERS]
           + [f"max(CASE WHEN year_nr = {n} AND basis = 'eff' THEN window_end END) AS seff_end_{_sfx(n)}"
              for n in NUMBERS])
    c["window_header"] = "SELECT " + ", ".join(hdr) + " FROM report_windows"
    c["active_employees"] = f"""
SELECT DISTINCT login FROM assignment_versions
WHERE login IS NOT NULL AND assignment_status_type_id <> 3
  AND effective_start_date <= {R} AND {R} <= effective_end_date
  AND login NOT IN (SELECT lookup_code FROM code_values WHERE lookup_type = 'STATEMENT_EXCLUSION'
                    AND attribute1 = 'all' AND lookup_code IS NOT NULL)"""
    c["assignment_history"] = """
SELECT DISTINCT login, assignment_id FROM assignment_versions
WHERE assignment_status_type_id <> 3 AND login IN (SELECT login FROM active_employees)"""
    c["group_priority"] = """
SELECT DISTINCT
  CAST(CASE WHEN regexp_full_match(trim(lookup_code), '[+-]?[0-9]+') THEN trim(lookup_code) END AS BIGINT)
    AS business_group_id,
  CAST(CASE WHEN regexp_full_match(trim(attribute1), '[+-]?[0-9]+') THEN trim(attribute1) END AS BIGINT)
    AS priority
FROM code_values WHERE lookup_type = 'XXBUD_BG_PRIORITY'
  AND regexp_full_match(trim(lookup_code), '[+-]?[0-9]+') AND regexp_full_match(trim(attribute1), '[+-]?[0-9]+')"""
    c["first_contract"] = """
SELECT contract_id, reference AS contract_number, contract_date,
       '№ ' || coalesce(reference, '') || ' от ' || coalesce(strftime(contract_date, '%d.%m.%Y'), '')
         AS contract_label
FROM (
  SELECT contract_id, reference,
    CASE WHEN attribute_category = 'TD' AND try_strptime(signed_date_text, '%Y/%m/%d %H:%M:%S') IS NOT NULL
         THEN CAST(try_strptime(signed_date_text, '%Y/%m/%d %H:%M:%S') AS DATE)
         ELSE effective_start_date END AS contract_date,
    row_number() OVER (PARTITION BY contract_id ORDER BY effective_start_date, reference NULLS LAST,
                       signed_date_text NULLS LAST, attribute_category NULLS LAST) AS rn
  FROM contract_versions) WHERE rn = 1"""
    c["versions_at_r"] = f"""
SELECT DISTINCT * FROM assignment_versions
WHERE effective_start_date <= {R} AND {R} <= effective_end_date
  AND login IN (SELECT login FROM active_employees)"""
    c["assignment_details"] = """
SELECT v.assignment_id, v.login, v.assignment_number, v.person_id, v.party_id,
  coalesce(f.contract_label, 'Нет данных') AS contract_label,
  coalesce(v.legal_entity_name, 'Нет данных') AS legal_entity_name,
  coalesce(v.job_name, 'Нет данных') AS job_name, v.legal_entity_id, v.business_group_id
FROM versions_at_r v LEFT JOIN first_contract f ON f.contract_id = v.contract_id"""
    c["main_assignments"] = """
SELECT login, assignment_id, person_id, party_id, position_id, business_group_id, priority,
  CASE WHEN main_asg_flag = 'Y'
        AND priority = min(CASE WHEN main_asg_flag = 'Y' THEN priority END) OVER (PARTITION BY login)
       THEN 'Y' ELSE 'N' END AS main_asg_flag
FROM (SELECT v.*, CAST(coalesce(g.priority, 100) AS BIGINT) AS priority
      FROM versions_at_r v LEFT JOIN group_priority g ON g.business_group_id = v.business_group_id
      WHERE v.assignment_status_type_id <> 3)"""
    c["assignment_salary"] = f"""
SELECT assignment_id, universal_salary_amount AS asg_salary, rep_currency_id AS asg_currency,
       rep_salary_rate AS asg_rate
FROM salary_months WHERE from_day_dt <= {R} AND {R} <= to_day_dt"""
    c["distinct_fx_rates"] = """
SELECT DISTINCT rate_type, from_currency_id, to_currency_id, conversion_day, conversion_day_to, rate
FROM market_rates WHERE rate_type <> 'SHARE_CLOSE'"""
    c["active_reviews"] = f"""
SELECT subject_login, CAST(date_trunc('month', review_start_date + INTERVAL 2 MONTH) AS DATE) AS look_date,
  CAST(year(review_start_date + INTERVAL 2 MONTH) * 100 + month(review_start_date + INTERVAL 2 MONTH) AS BIGINT)
    AS look_mth_id,
  salary_after_review_val, bonus_absolute, bonus_rsu
FROM salary_reviews
WHERE status = 'announced' AND review_start_date <= {T}
  AND {T} <= CAST(date_trunc('month', review_start_date + INTERVAL 3 MONTH) AS DATE)"""
    c["reporting_currency"] = f"""
SELECT m.login, m.assignment_id, s.rep_currency_id AS main_currency, s.universal_salary_amount,
       coalesce(s.user_conversion_type, 'Курс ЦБ РФ') AS conversion_type
FROM main_assignments m JOIN salary_months s ON s.assignment_id = m.assignment_id
WHERE m.main_asg_flag = 'Y' AND s.from_day_dt <= {R} AND {R} <= s.to_day_dt"""
    c["assignment_currency_map"] = """
SELECT DISTINCT h.assignment_id, r.assignment_id AS main_assignment_id, r.main_currency, h.login, r.conversion_type
FROM assignment_history h JOIN reporting_currency r ON r.login = h.login"""
    c["payment_type_names"] = """
SELECT DISTINCT description AS element_key,
  CASE lookup_type WHEN 'REP_STAFFCABINET_V_BONUS' THEN 'bonus' WHEN 'REP_STAFFCABINET_V_OTHER' THEN 'other'
                   ELSE 'piecerate' END AS payment_type
FROM code_values
WHERE lookup_type IN ('REP_STAFFCABINET_V_BONUS', 'REP_STAFFCABINET_V_OTHER', 'REP_STAFFCABINET_V_PIECERATE')
  AND description IS NOT NULL"""
    c["classify_payments"] = f"""
SELECT m.login, p.assignment_id, p.payment_day_dt, t.payment_type, p.currency_id, m.main_currency,
       m.conversion_type, CAST(sum(p.amount) AS DECIMAL(38,2)) AS amount
FROM payroll_entries p
JOIN payment_type_names t ON t.element_key = regexp_replace(trim(p.element_name), ' +', ' ', 'g')
JOIN assignment_currency_map m ON m.assignment_id = p.assignment_id
CROSS JOIN window_horizon h
WHERE p.element_group_name = 'Budgetary Control Bonus' AND p.tax <> 'A'
  AND p.payment_day_dt BETWEEN h.horizon_start AND h.horizon_end AND p.payment_day_dt <= {R}
GROUP BY ALL"""
    c["convert_payments"] = f"""
SELECT login, payment_day_dt, payment_type, CAST(amount AS DECIMAL(38,10)) AS amount
FROM classify_payments WHERE currency_id = main_currency
UNION ALL
SELECT p.login, p.payment_day_dt, p.payment_type,
       CAST(CAST(p.amount AS DECIMAL(38,2)) * CAST(r.rate AS DECIMAL(38,8)) AS DECIMAL(38,10))
FROM classify_payments p JOIN distinct_fx_rates r
  ON r.rate_type = p.conversion_type AND r.from_currency_id = p.currency_id AND r.to_currency_id = p.main_currency
 AND r.conversion_day <= {R} AND {R} <= r.conversion_day_to
WHERE p.currency_id <> p.main_currency"""
    c["forecast_bonus"] = """
SELECT * FROM convert_payments
UNION ALL
SELECT subject_login, look_date, 'bonus', CAST(bonus_absolute AS DECIMAL(38,10))
FROM active_reviews WHERE coalesce(bonus_rsu, 0) = 0"""
    pay = ",\n  ".join(_window_sums(t, "amount", "payment_day_dt", f"payment_type = '{t}'")
                       for t in ("bonus", "piecerate", "other"))
    c["payment_windows"] = f"SELECT login,\n  {pay}\nFROM forecast_bonus CROSS JOIN wb GROUP BY login"
    c["current_salary"] = f"""
SELECT login, main_rep_currency_id,
  CAST(round(sum(CAST(universal_salary_amount AS DECIMAL(38,2))
                 * CAST(coalesce(conversion_rate, 1) AS DECIMAL(38,8))), 2) AS DECIMAL(38,2)) AS salary_amount
FROM salary_months WHERE from_day_dt <= {R} AND {R} <= to_day_dt GROUP BY login, main_rep_currency_id"""
    c["salary_forecast"] = """
SELECT m.login, m.mth_id, CAST(coalesce(r.salary_after_review_val, m.s) AS DECIMAL(38,2)) AS salary_amount,
       r.salary_after_review_val
FROM (SELECT login, mth_id, sum(salary_amount) AS s FROM salary_months GROUP BY login, mth_id) m
LEFT JOIN active_reviews r ON r.subject_login = m.login AND r.look_mth_id <= m.mth_id"""
    sal = _window_sums("salary", "salary_amount", "make_date(CAST(mth_id // 100 AS INTEGER), "
                       "CAST(mth_id % 100 AS INTEGER), 1)", month=True)
    c["salary_windows"] = f"SELECT login,\n  {sal}\nFROM salary_forecast CROSS JOIN wb GROUP BY login"
    c["price_intervals"] = """
SELECT attribute1 AS class_code, start_date_active AS start_date,
       coalesce(end_date_active, DATE '4000-01-01') AS end_date,
       TRY_CAST(replace(trim(description), ',', '.') AS DECIMAL(18,8)) AS price
FROM code_values WHERE lookup_type = 'XXHR_O_GRANT_PRICE' AND language = 'RU'
UNION ALL
SELECT k.lookup_code, q.conversion_day, coalesce(n.next_day - 1, DATE '3999-12-31'), CAST(q.rate AS DECIMAL(18,8))
FROM market_rates q
JOIN (SELECT conversion_day, lead(conversion_day) OVER (ORDER BY conversion_day) AS next_day
      FROM (SELECT DISTINCT conversion_day FROM market_rates WHERE rate_type = 'SHARE_CLOSE')) n
  ON n.conversion_day = q.conversion_day
CROSS JOIN (SELECT lookup_code FROM code_values
            WHERE lookup_type = 'XXHR_O_CLASS_CODES' AND language = 'US' AND attribute1 = '202') k
WHERE q.rate_type = 'SHARE_CLOSE'"""
    c["eligible_tranches"] = """
SELECT v.tranche_id, lower(v.holder_login) AS login, v.entity_code, v.class_code, v.grant_price,
       v.grant_currency, v.vest_date, v.units
FROM vesting_lines v CROSS JOIN window_horizon h
WHERE v.vest_date BETWEEN h.horizon_start AND h.horizon_end
  AND v.grant_status IS NOT NULL AND v.schedule_status IS NOT NULL
  AND strpos(v.grant_status, 'DELETED') = 0 AND strpos(v.grant_status, 'NOT_AGREED') = 0
  AND strpos(v.schedule_status, 'DELETED') = 0 AND strpos(v.schedule_status, 'NOT_AGREED') = 0
  AND v.declared = 'Y' AND v.schedule_date_to = DATE '4000-01-01'
  AND (v.deal_targets IS NULL OR len(v.deal_targets) = 0
       OR len(list_filter(v.deal_targets, lambda x: x IS NULL)) > 0)
  AND lower(v.holder_login) IN (SELECT login FROM active_employees)"""
    c["vesting_value"] = """
SELECT t.login, e.meaning AS vest_legal_entity_name, t.vest_date, t.grant_currency,
  CAST(sum(CASE WHEN t.grant_price IS NOT NULL THEN
      round(greatest(CAST(coalesce(p.price, 0) AS DECIMAL(38,8)) - CAST(t.grant_price AS DECIMAL(38,8)), 0)
            * CAST(t.units AS DECIMAL(38,4)), 8) END) AS DECIMAL(38,8)) AS amount
FROM eligible_tranches t
LEFT JOIN price_intervals p ON p.class_code = t.class_code AND p.start_date <= t.vest_date
                           AND t.vest_date <= p.end_date
LEFT JOIN (SELECT lookup_code, meaning FROM code_values
           WHERE lookup_type = 'XXHR_O_ENTITYES' AND language = 'US') e ON e.lookup_code = t.entity_code
GROUP BY t.login, e.meaning, t.vest_date, t.grant_currency"""
    c["convert_vesting"] = """
SELECT v.login, v.vest_legal_entity_name, v.vest_date, CAST(v.amount AS DECIMAL(38,16)) AS amount
FROM vesting_value v JOIN reporting_currency c ON c.login = v.login WHERE v.grant_currency = c.main_currency
UNION ALL
SELECT v.login, v.vest_legal_entity_name, v.vest_date,
       CAST(CAST(v.amount AS DECIMAL(38,8)) * CAST(r.rate AS DECIMAL(38,8)) AS DECIMAL(38,16))
FROM vesting_value v JOIN reporting_currency c ON c.login = v.login
JOIN distinct_fx_rates r ON r.rate_type = c.conversion_type AND r.from_currency_id = v.grant_currency
 AND r.to_currency_id = c.main_currency AND r.conversion_day <= v.vest_date AND v.vest_date <= r.conversion_day_to
WHERE v.grant_currency <> c.main_currency"""
    ves = _window_sums("vest_le", "amount", "vest_date")
    c["vesting_entity_windows"] = (f"SELECT login, vest_legal_entity_name,\n  {ves}\n"
                                   "FROM convert_vesting CROSS JOIN wb GROUP BY login, vest_legal_entity_name")
    tot = ", ".join(f"CAST(sum(vest_le_{b}_sum_{_sfx(n)}) AS DECIMAL(38,2)) AS vest_{b}_sum_{_sfx(n)}"
                    for b in BASES for n in NUMBERS)
    c["vesting_total_windows"] = f"SELECT login, {tot} FROM vesting_entity_windows GROUP BY login"
    c["eligible_loans"] = f"""
SELECT a.assignment_id, a.login, a.assignment_status_name, l.loan_id,
  CASE WHEN l.loan_type_name = 'Sign up (2 года)' AND l.additional_agreement_day_dt IS NULL THEN 'Sign up'
       ELSE l.loan_type_name END AS loan_type,
  CASE WHEN l.loan_type_name = 'Sign up (2 года)' AND l.additional_agreement_day_dt IS NOT NULL THEN
         CASE WHEN l.loan_contr_day_dt = last_day(l.loan_contr_day_dt)
              THEN last_day(CAST(l.loan_contr_day_dt + INTERVAL 12 MONTH AS DATE))
              ELSE CAST(l.loan_contr_day_dt + INTERVAL 12 MONTH AS DATE) END
       ELSE l.loan_contr_day_dt END AS contract_day,
  l.loan_amount, l.currency_id
FROM (SELECT DISTINCT * FROM assignment_versions
      WHERE effective_start_date <= {T} AND {T} <= effective_end_date AND irc_flag = 0
        AND people_group_id IN (10, 11, 12) AND login IN (SELECT login FROM active_employees)) a
JOIN (SELECT DISTINCT loan_id, person_id, loan_type_name, loan_contr_day_dt, additional_agreement_day_dt,
             loan_amount, currency_id
      FROM loan_lines CROSS JOIN window_horizon h
      WHERE loan_type_name <> 'Нет данных' AND loan_contr_day_dt >= h.horizon_start) l
  ON l.person_id = a.person_id"""
    c["serviced_loans"] = """
SELECT e.* FROM eligible_loans e
JOIN (SELECT assignment_id, loan_id FROM (
        SELECT assignment_id, loan_id, payment_num, saldo_main_amount,
               max(payment_num) OVER (PARTITION BY assignment_id, loan_id) AS last_num
        FROM loan_lines WHERE assignment_id IS NOT NULL)
      WHERE payment_num = last_num AND saldo_main_amount IS NOT NULL) t
  ON t.assignment_id = e.assignment_id AND t.loan_id = e.loan_id
WHERE e.assignment_status_name <> 'Назнач. прекращ.'
  AND e.loan_type IN ('Sign up', 'Sign up (2 года)', 'Retention')"""
    # amount / 0.87 to ten places, half away from zero, in exact integer arithmetic.
    c["gross_up_loans"] = """
SELECT contract_day, loan_type, currency_id, assignment_id, login,
  CAST(CAST((2 * cents * CAST(10000000000 AS HUGEINT) + sign(cents) * 87) // 174 AS DECIMAL(28,0))
       * CAST(0.0000000001 AS DECIMAL(10,10)) AS DECIMAL(38,10)) AS amount
FROM (SELECT contract_day, loan_type, currency_id, assignment_id, login,
             CAST(sum(loan_amount) * 100 AS HUGEINT) AS cents
      FROM serviced_loans GROUP BY contract_day, loan_type, currency_id, assignment_id, login)"""
    c["convert_loans"] = """
SELECT g.login, g.loan_type, g.contract_day, CAST(g.amount AS DECIMAL(38,18)) AS amount
FROM gross_up_loans g JOIN reporting_currency c ON c.login = g.login WHERE g.currency_id = c.main_currency
UNION ALL
SELECT g.login, g.loan_type, g.contract_day,
       CAST(CAST(g.amount AS DECIMAL(38,10)) * CAST(r.rate AS DECIMAL(38,8)) AS DECIMAL(38,18))
FROM gross_up_loans g JOIN reporting_currency c ON c.login = g.login
JOIN distinct_fx_rates r ON r.rate_type = c.conversion_type AND r.from_currency_id = g.currency_id
 AND r.to_currency_id = c.main_currency AND r.conversion_day <= g.contract_day
 AND g.contract_day <= r.conversion_day_to
WHERE g.currency_id <> c.main_currency"""
    loans = ",\n  ".join([
        _window_sums("signup", "amount", "contract_day", "loan_type = 'Sign up'"),
        _window_sums("signup2", "amount", "contract_day", "loan_type = 'Sign up (2 года)'"),
        _window_sums("retention", "amount", "contract_day", "loan_type = 'Retention'", zero_forward=True),
    ])
    c["loan_windows"] = f"SELECT login,\n  {loans}\nFROM convert_loans CROSS JOIN wb GROUP BY login"
    parts = (("s", "salary"), ("p", "bonus"), ("p", "piecerate"), ("p", "other"), ("l", "signup"),
             ("l", "signup2"), ("l", "retention"), ("v", "vest"))
    inc = []
    for b in BASES:
        for n in NUMBERS:
            terms = " + ".join(f"coalesce({a}.{p}_{b}_sum_{_sfx(n)}, 0)" for a, p in parts)
            inc.append(f"CAST({terms} AS DECIMAL(38,2)) AS income_{b}_sum_{_sfx(n)}")
    c["income_parts"] = """
SELECT e.login, s.*, p.*, l.*, v.* FROM active_employees e
LEFT JOIN salary_windows s ON s.login = e.login LEFT JOIN payment_windows p ON p.login = e.login
LEFT JOIN loan_windows l ON l.login = e.login LEFT JOIN vesting_total_windows v ON v.login = e.login"""
    c["total_income"] = ("SELECT e.login, " + ", ".join(inc) + """
FROM active_employees e
LEFT JOIN salary_windows s ON s.login = e.login LEFT JOIN payment_windows p ON p.login = e.login
LEFT JOIN loan_windows l ON l.login = e.login LEFT JOIN vesting_total_windows v ON v.login = e.login""")
    z = []
    for b in BASES:
        for n in NUMBERS:
            z.append(f"coalesce(s.salary_{b}_sum_{_sfx(n)}, 0) AS salary_{b}_sum_{_sfx(n)}")
    for b in BASES:
        for t in ("bonus", "piecerate", "other"):
            for n in NUMBERS:
                z.append(f"coalesce(p.{t}_{b}_sum_{_sfx(n)}, 0) AS {t}_{b}_sum_{_sfx(n)}")
    for t in ("signup", "signup2", "retention"):
        for b in BASES:
            for n in NUMBERS:
                z.append(f"coalesce(l.{t}_{b}_sum_{_sfx(n)}, 0) AS {t}_{b}_sum_{_sfx(n)}")
    z.append("e.vest_legal_entity_name")
    for b in BASES:
        for n in NUMBERS:
            z.append(f"coalesce(e.vest_le_{b}_sum_{_sfx(n)}, 0) AS vest_le_{b}_sum_{_sfx(n)}")
    for b in BASES:
        for n in NUMBERS:
            z.append(f"coalesce(v.vest_{b}_sum_{_sfx(n)}, 0) AS vest_{b}_sum_{_sfx(n)}")
    z += inc
    hdr_cols = ([f"h.scal_{_sfx(n)}" for n in NUMBERS] + [f"h.seff_beg_{_sfx(n)}" for n in NUMBERS]
                + [f"h.seff_end_{_sfx(n)}" for n in NUMBERS])
    c["compensation_statement"] = f"""
SELECT a.login, a.assignment_id, d.assignment_number, sa.asg_salary, sa.asg_currency, {R} AS report_date,
  sa.asg_rate, d.legal_entity_name AS asg_legal_entity_name, d.job_name AS asg_job_name,
  d.contract_label AS asg_contract_number, a.main_asg_flag, a.person_id, a.party_id,
  cs.salary_amount AS salary, cs.main_rep_currency_id AS main_asg_currency,
  {", ".join(z)}, {", ".join(hdr_cols)}
FROM main_assignments a
LEFT JOIN assignment_details d ON d.assignment_id = a.assignment_id
LEFT JOIN assignment_salary sa ON sa.assignment_id = a.assignment_id
LEFT JOIN current_salary cs ON cs.login = a.login
LEFT JOIN salary_windows s ON s.login = a.login
LEFT JOIN payment_windows p ON p.login = a.login
LEFT JOIN loan_windows l ON l.login = a.login
LEFT JOIN vesting_total_windows v ON v.login = a.login
LEFT JOIN vesting_entity_windows e ON e.login = a.login
CROSS JOIN window_header h"""
    c["upcoming_vesting_by_month"] = f"""
SELECT CAST(year(vest_date) * 100 + month(vest_date) AS BIGINT) AS vest_month, vest_legal_entity_name,
       grant_currency, CAST(sum(amount) AS DECIMAL(38,8)) AS amount, count(DISTINCT login) AS employees
FROM vesting_value WHERE vest_date > {R} GROUP BY ALL"""
    c["income_by_legal_entity"] = """
SELECT p.legal_entity_name, p.main_currency, count(DISTINCT p.login) AS employees,
       CAST(sum(t.income_cal_sum_1) AS DECIMAL(38,2)) AS income_cal_1,
       CAST(sum(t.income_eff_sum_1) AS DECIMAL(38,2)) AS income_eff_1
FROM (SELECT DISTINCT d.login, d.legal_entity_name, r.main_currency
      FROM assignment_details d JOIN reporting_currency r ON r.login = d.login
      WHERE d.assignment_id IN (SELECT assignment_id FROM main_assignments WHERE main_asg_flag = 'Y')) p
JOIN total_income t ON t.login = p.login
GROUP BY p.legal_entity_name, p.main_currency"""
    months = ", ".join(f"({m // 12 * 100 + m % 12 + 1})" for m in range(as_of.year * 12 + as_of.month - 1,
                                                                      as_of.year * 12 + as_of.month + 11))
    parts = {
        "salary": "SELECT login, mth_id AS m, salary_amount AS amount FROM salary_forecast",
        "bonus": ("SELECT subject_login AS login, look_mth_id AS m, bonus_absolute AS amount FROM active_reviews "
                  "WHERE coalesce(bonus_rsu, 0) = 0"),
        "signup": ("SELECT login, year(contract_day) * 100 + month(contract_day) AS m, amount FROM convert_loans "
                   "WHERE loan_type IN ('Sign up', 'Sign up (2 года)')"),
        "vesting": "SELECT login, year(vest_date) * 100 + month(vest_date) AS m, amount FROM convert_vesting",
    }
    sums = ",\n".join(
        f"  CAST(round(coalesce((SELECT sum(a.amount) FROM ({sql}) a JOIN pairs p ON p.login = a.login WHERE a.m = g.mth_id "
        f"AND p.legal_entity_name = g.legal_entity_name AND p.main_currency IS NOT DISTINCT FROM g.main_currency), 0), 2) "
        f"AS DECIMAL(38,2)) AS {name}" for name, sql in parts.items())
    c["compensation_budget"] = f"""
WITH pairs AS (SELECT DISTINCT d.login, d.legal_entity_name, r.main_currency
      FROM assignment_details d JOIN reporting_currency r ON r.login = d.login
      WHERE d.assignment_id IN (SELECT assignment_id FROM main_assignments WHERE main_asg_flag = 'Y')),
g AS (SELECT DISTINCT CAST(mth_id AS BIGINT) AS mth_id, legal_entity_name, main_currency
      FROM pairs CROSS JOIN (VALUES {months}) t(mth_id))
SELECT *, CAST(salary + bonus + signup + vesting AS DECIMAL(38,2)) AS total FROM (SELECT g.*,
{sums}
FROM g)"""
    # Whole cents and doubled ranks keep the median exact.
    c["pay_against_peers"] = """
WITH r AS (SELECT d.assignment_id, d.job_name, s.asg_currency AS currency_id,
                  CAST(round(s.asg_salary / s.asg_rate, 2) AS DECIMAL(38,2)) AS full_time_pay
           FROM (SELECT DISTINCT assignment_id, job_name FROM assignment_details
                 WHERE assignment_id IN (SELECT assignment_id FROM main_assignments)) d
           JOIN assignment_salary s ON s.assignment_id = d.assignment_id
           WHERE s.asg_salary IS NOT NULL AND s.asg_currency IS NOT NULL AND s.asg_rate <> 0),
o AS (SELECT *, row_number() OVER (PARTITION BY job_name, currency_id ORDER BY full_time_pay) AS n,
             count(*) OVER (PARTITION BY job_name, currency_id) AS peers FROM r),
m AS (SELECT job_name, currency_id, peers,
             CAST((CAST(100 * (min(full_time_pay) + max(full_time_pay)) AS HUGEINT) + 1) // 2 AS DECIMAL(38,0))
               * CAST(0.01 AS DECIMAL(38,2)) AS median_pay
      FROM o WHERE n IN ((peers + 1) // 2, peers // 2 + 1) GROUP BY ALL)
SELECT r.assignment_id, r.job_name, r.currency_id, r.full_time_pay, m.peers, CAST(m.median_pay AS DECIMAL(38,2)) AS median_pay,
       CAST(CASE WHEN m.median_pay <> 0 THEN CAST((2 * CAST(100 * r.full_time_pay AS HUGEINT) * 1000000
              + CAST(100 * m.median_pay AS HUGEINT)) // (2 * CAST(100 * m.median_pay AS HUGEINT)) AS DECIMAL(38,0))
              * CAST(0.000001 AS DECIMAL(38,6)) END AS DECIMAL(38,6)) AS ratio
FROM r JOIN m ON m.job_name = r.job_name AND m.currency_id = r.currency_id"""
    return c


# Which CTEs each report needs, in dependency order.
_DEPS = {
    "report_windows": ["years"],
    "window_horizon": ["report_windows"],
    "window_header": ["report_windows"],
    "wb": ["report_windows"],
    "assignment_history": ["active_employees"],
    "versions_at_r": ["active_employees"],
    "assignment_details": ["versions_at_r", "first_contract"],
    "main_assignments": ["versions_at_r", "group_priority"],
    "reporting_currency": ["main_assignments"],
    "assignment_currency_map": ["assignment_history", "reporting_currency"],
    "classify_payments": ["payment_type_names", "assignment_currency_map", "window_horizon"],
    "convert_payments": ["classify_payments", "distinct_fx_rates"],
    "forecast_bonus": ["convert_payments", "active_reviews"],
    "payment_windows": ["forecast_bonus", "wb"],
    "salary_forecast": ["active_reviews"],
    "salary_windows": ["salary_forecast", "wb"],
    "eligible_tranches": ["window_horizon", "active_employees"],
    "vesting_value": ["eligible_tranches", "price_intervals"],
    "convert_vesting": ["vesting_value", "reporting_currency", "distinct_fx_rates"],
    "vesting_entity_windows": ["convert_vesting", "wb"],
    "vesting_total_windows": ["vesting_entity_windows"],
    "eligible_loans": ["window_horizon", "active_employees"],
    "serviced_loans": ["eligible_loans"],
    "gross_up_loans": ["serviced_loans"],
    "convert_loans": ["gross_up_loans", "reporting_currency", "distinct_fx_rates"],
    "loan_windows": ["convert_loans", "wb"],
    "compensation_statement": ["main_assignments", "assignment_details", "assignment_salary", "current_salary",
                               "salary_windows", "payment_windows", "loan_windows", "vesting_total_windows",
                               "vesting_entity_windows", "window_header"],
    "upcoming_vesting_by_month": ["vesting_value"],
    "income_by_legal_entity": ["total_income", "assignment_details", "main_assignments", "reporting_currency"],
    "compensation_budget": ["assignment_details", "main_assignments", "reporting_currency", "salary_forecast",
                            "active_reviews", "convert_loans", "convert_vesting"],
    "pay_against_peers": ["main_assignments", "assignment_details", "assignment_salary"],
    "total_income": ["active_employees", "salary_windows", "payment_windows", "loan_windows",
                     "vesting_total_windows"],
}

REPORTS = [
    "report_windows", "window_horizon", "window_header", "active_employees", "assignment_history",
    "group_priority", "first_contract", "assignment_details", "main_assignments", "assignment_salary",
    "distinct_fx_rates", "active_reviews", "reporting_currency", "assignment_currency_map", "classify_payments",
    "convert_payments", "forecast_bonus", "payment_windows", "current_salary", "salary_forecast",
    "salary_windows", "price_intervals", "eligible_tranches", "vesting_value", "convert_vesting",
    "vesting_entity_windows", "vesting_total_windows", "eligible_loans", "serviced_loans", "gross_up_loans",
    "convert_loans", "loan_windows", "total_income", "upcoming_vesting_by_month", "income_by_legal_entity",
    "compensation_statement", "compensation_budget", "pay_against_peers",
]


# Computed once; also keeps DuckDB's join planner on a path it handles well.
_MATERIALIZED = {"eligible_loans"}


def _order(name: str, seen: list[str]) -> list[str]:
    for d in _DEPS.get(name, []):
        _order(d, seen)
    if name not in seen:
        seen.append(name)
    return seen


def compose(ctes: dict[str, str], name: str, final: str | None = None) -> str:
    chain = _order(name, [])
    body = ",\n".join(f"{n} AS {'MATERIALIZED ' if n in _MATERIALIZED else ''}(\n{ctes[n].strip()}\n)"
                       for n in chain)
    return f"WITH {body}\nSELECT * FROM {name}" if final is None else f"WITH {body}\n{final}"


def compensation_sql(as_of: dt.date) -> dict[str, str]:
    """Report name -> DuckDB SQL computing it at run date ``as_of``."""
    ctes = _ctes(as_of)
    return {name: compose(ctes, name) for name in REPORTS}


def statement_changes_sql(as_of: dt.date, before: dt.date) -> str:
    """Income of the last twelve months per login at two run dates, and how it changed."""
    old, new = (compensation_sql(day)["total_income"] for day in (before, as_of))
    return f"""
SELECT coalesce(o.login, n.login) AS login,
       CASE WHEN o.login IS NULL THEN 'added' WHEN n.login IS NULL THEN 'removed'
            WHEN o.income_eff_sum_1 IS NOT DISTINCT FROM n.income_eff_sum_1 THEN 'same' ELSE 'changed' END AS change,
       o.income_eff_sum_1 AS income_before, n.income_eff_sum_1 AS income_after
FROM ({old}) o FULL JOIN ({new}) n ON o.login = n.login"""
