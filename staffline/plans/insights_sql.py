"""Reference SQL (DuckDB dialect) for the operational reports, ingestion and streams.

Plain, brute-force statements of each result: day-by-day rate coverage, all
pairs of versions of an assignment, exact integer arithmetic for ratios.
"""

from __future__ import annotations

PAY_MONTH = "CAST(year(payment_day_dt) * 100 + month(payment_day_dt) AS BIGINT)"
CLASSIFIED = ("SELECT description FROM code_values WHERE lookup_type IN ('REP_STAFFCABINET_V_BONUS', "
              "'REP_STAFFCABINET_V_OTHER', 'REP_STAFFCABINET_V_PIECERATE') AND description IS NOT NULL")

PAYROLL_MONTHLY_TOTALS = f"""
SELECT {PAY_MONTH} AS pay_month, element_group_name, currency_id, count(*) AS entries,
       count(DISTINCT assignment_id) AS assignments, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM payroll_entries GROUP BY ALL"""

UNCLASSIFIED_PAYMENT_ELEMENTS = f"""
SELECT norm_name, count(*) AS entries, CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
       min(payment_day_dt) AS first_day, max(payment_day_dt) AS last_day
FROM (SELECT *, regexp_replace(trim(element_name), ' +', ' ', 'g') AS norm_name FROM payroll_entries
      WHERE element_group_name = 'Budgetary Control Bonus')
WHERE norm_name NOT IN ({CLASSIFIED})
GROUP BY norm_name"""

FX_RATE_COVERAGE = """
WITH r AS (SELECT DISTINCT rate_type, from_currency_id, to_currency_id, conversion_day, conversion_day_to, rate
           FROM market_rates WHERE rate_type <> 'SHARE_CLOSE'),
span AS (SELECT rate_type, from_currency_id, to_currency_id, min(conversion_day) AS lo, max(conversion_day_to) AS hi
         FROM r GROUP BY ALL),
days AS (SELECT rate_type, from_currency_id, to_currency_id,
                CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
                  AS rate_day FROM span),
cov AS (SELECT d.rate_type, d.from_currency_id, d.to_currency_id, d.rate_day, count(DISTINCT r.rate) AS n
        FROM days d LEFT JOIN r ON r.rate_type = d.rate_type AND r.from_currency_id = d.from_currency_id
          AND r.to_currency_id = d.to_currency_id AND r.conversion_day <= d.rate_day
          AND d.rate_day <= r.conversion_day_to
        GROUP BY ALL)
SELECT rate_type, from_currency_id, to_currency_id, rate_day,
       CASE WHEN n = 0 THEN 'missing' ELSE 'conflict' END AS issue, CAST(n AS BIGINT) AS rates
FROM cov WHERE n <> 1"""

OVERLAPPING_ASSIGNMENT_VERSIONS = """
WITH v AS (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM assignment_versions
  WHERE effective_start_date <= effective_end_date))
SELECT a.assignment_id,
  CASE WHEN a.effective_start_date < b.effective_start_date OR (a.effective_start_date = b.effective_start_date
            AND a.effective_end_date <= b.effective_end_date) THEN a.effective_start_date ELSE b.effective_start_date END
    AS start_1,
  CASE WHEN a.effective_start_date < b.effective_start_date OR (a.effective_start_date = b.effective_start_date
            AND a.effective_end_date <= b.effective_end_date) THEN a.effective_end_date ELSE b.effective_end_date END
    AS end_1,
  CASE WHEN a.effective_start_date < b.effective_start_date OR (a.effective_start_date = b.effective_start_date
            AND a.effective_end_date <= b.effective_end_date) THEN b.effective_start_date ELSE a.effective_start_date END
    AS start_2,
  CASE WHEN a.effective_start_date < b.effective_start_date OR (a.effective_start_date = b.effective_start_date
            AND a.effective_end_date <= b.effective_end_date) THEN b.effective_end_date ELSE a.effective_end_date END
    AS end_2,
  CAST(least(a.effective_end_date, b.effective_end_date) - greatest(a.effective_start_date, b.effective_start_date)
       + 1 AS BIGINT) AS overlap_days
FROM v a JOIN v b ON a.assignment_id = b.assignment_id AND a.rid < b.rid
 AND a.effective_start_date <= b.effective_end_date AND b.effective_start_date <= a.effective_end_date"""

OUTSTANDING_LOAN_BALANCES = """
WITH l AS (SELECT loan_id, max(payment_num) AS last_num, max(loan_amount) AS principal,
                  max(loan_type_name) AS loan_type_name, max(currency_id) AS currency_id
           FROM loan_lines GROUP BY loan_id),
b AS (SELECT x.loan_id, max(x.saldo_main_amount) AS balance FROM loan_lines x
      JOIN l ON l.loan_id = x.loan_id AND x.payment_num = l.last_num
      WHERE x.saldo_main_amount IS NOT NULL GROUP BY x.loan_id)
SELECT l.loan_type_name, l.currency_id, count(*) AS loans, CAST(sum(b.balance) AS DECIMAL(38,2)) AS balance,
       CAST(sum(l.principal) AS DECIMAL(38,2)) AS principal
FROM l JOIN b ON b.loan_id = l.loan_id GROUP BY ALL"""

# uplift = after / before - 1 to six places, half away from zero, in exact integer arithmetic.
REVIEW_SALARY_UPLIFT = """
SELECT subject_login, review_start_date, status, salary_after_review_val, salary_before,
  CAST(CASE WHEN salary_before IS NOT NULL AND salary_before <> 0 THEN
    CAST(sign(num) * sign(den) * ((2 * abs(num) * 1000000 + abs(den)) // (2 * abs(den))) AS DECIMAL(38,0))
    * CAST(0.000001 AS DECIMAL(38,6)) END AS DECIMAL(38,6)) AS uplift
FROM (
  SELECT r.*, CAST(m.s AS DECIMAL(38,2)) AS salary_before,
         CAST((r.salary_after_review_val - m.s) * 100 AS HUGEINT) AS num, CAST(m.s * 100 AS HUGEINT) AS den
  FROM salary_reviews r
  LEFT JOIN (SELECT login, mth_id, sum(salary_amount) AS s FROM salary_months GROUP BY login, mth_id) m
    ON m.login = r.subject_login
   AND m.mth_id = year(r.review_start_date - INTERVAL 1 MONTH) * 100 + month(r.review_start_date - INTERVAL 1 MONTH)
  WHERE r.status IN ('approved', 'announced') AND r.salary_after_review_val IS NOT NULL)"""

SALARY_COST_BY_LEGAL_ENTITY = """
SELECT s.mth_id, v.legal_entity_name, s.main_rep_currency_id, CAST(sum(s.salary_amount) AS DECIMAL(38,2)) AS cost,
       count(DISTINCT s.assignment_id) AS assignments, count(DISTINCT s.login) AS employees
FROM salary_months s
LEFT JOIN (SELECT DISTINCT * FROM assignment_versions) v
  ON v.assignment_id = s.assignment_id AND v.effective_start_date <= s.to_day_dt AND s.to_day_dt <= v.effective_end_date
GROUP BY ALL"""

INGEST_PAYROLL_ENTRIES = """
SELECT assignment_id, payment_day_dt, amount, nullif(currency_id, '') AS currency_id,
       nullif(element_group_name, '') AS element_group_name, nullif(element_name, '') AS element_name,
       nullif(tax, '') AS tax, entry_ts
FROM payroll_entries WHERE assignment_id IS NOT NULL AND payment_day_dt IS NOT NULL AND amount IS NOT NULL"""

INGEST_ASSIGNMENT_VERSIONS = """
SELECT DISTINCT assignment_id, effective_start_date, effective_end_date, login, person_id, party_id,
  assignment_status_type_id, main_asg_flag, business_group_id, legal_entity_id, people_group_id, irc_flag,
  full_name, assignment_number, assignment_status_name, position_id, business_group_name, legal_entity_name,
  job_id, job_name, contract_id, department_id, department_name, hire_date
FROM assignment_versions
WHERE effective_start_date IS NOT NULL AND effective_end_date IS NOT NULL
  AND effective_start_date <= effective_end_date"""


PAYROLL_BY_DEPARTMENT = f"""
SELECT {PAY_MONTH} AS pay_month, v.department_name, p.element_group_name, p.currency_id, count(*) AS entries,
       count(DISTINCT p.assignment_id) AS assignments, CAST(sum(p.amount) AS DECIMAL(38,2)) AS amount
FROM payroll_entries p
LEFT JOIN (SELECT DISTINCT assignment_id, effective_start_date, effective_end_date, department_name
           FROM assignment_versions) v
  ON v.assignment_id = p.assignment_id AND v.effective_start_date <= p.payment_day_dt
 AND p.payment_day_dt <= v.effective_end_date
GROUP BY ALL"""


PAYROLL_BRIDGE = """
WITH p AS (SELECT currency_id, assignment_id, date_trunc('month', payment_day_dt) AS m, coalesce(sum(amount), 0) AS pay
           FROM payroll_entries GROUP BY ALL),
j AS (SELECT coalesce(a.currency_id, b.currency_id) AS currency_id, coalesce(a.m, b.m + INTERVAL 1 MONTH) AS m,
             a.pay AS now, b.pay AS before
      FROM p a FULL JOIN p b ON a.assignment_id = b.assignment_id AND a.m = b.m + INTERVAL 1 MONTH
       AND coalesce(a.currency_id, '-') = coalesce(b.currency_id, '-'))
SELECT CAST(year(m) * 100 + month(m) AS BIGINT) AS pay_month, currency_id,
       CAST(coalesce(sum(before), 0) AS DECIMAL(38,2)) AS opening,
       CAST(coalesce(sum(now) FILTER (WHERE before IS NULL), 0) AS DECIMAL(38,2)) AS started,
       CAST(coalesce(-sum(before) FILTER (WHERE now IS NULL), 0) AS DECIMAL(38,2)) AS stopped,
       CAST(coalesce(sum(now - before) FILTER (WHERE now > before), 0) AS DECIMAL(38,2)) AS raised,
       CAST(coalesce(sum(now - before) FILTER (WHERE now < before), 0) AS DECIMAL(38,2)) AS lowered,
       CAST(coalesce(sum(now), 0) AS DECIMAL(38,2)) AS closing
FROM j GROUP BY ALL"""

# Day by day within each span between two changes; gaps and equal neighbours decide where a row ends.
EMPLOYMENT_RECORD = """
WITH v AS (SELECT DISTINCT party_id, effective_start_date AS s, effective_end_date AS e, assignment_id, legal_entity_name,
                  department_name, job_name
           FROM assignment_versions WHERE assignment_status_type_id <> 3 AND effective_start_date <= effective_end_date),
cuts AS (SELECT party_id, s AS d FROM v UNION SELECT party_id, CAST(e + INTERVAL 1 DAY AS DATE) FROM v),
spans AS (SELECT party_id, d, lead(d) OVER (PARTITION BY party_id ORDER BY d) AS nxt FROM cuts),
held AS (SELECT x.party_id, x.d, x.nxt,
                coalesce(list_sort(list(DISTINCT v.assignment_id) FILTER (WHERE v.assignment_id IS NOT NULL)), []) AS assignments,
                coalesce(list_sort(list(DISTINCT v.legal_entity_name) FILTER (WHERE v.legal_entity_name IS NOT NULL)), []) AS legal_entities,
                coalesce(list_sort(list(DISTINCT v.department_name) FILTER (WHERE v.department_name IS NOT NULL)), []) AS departments,
                coalesce(list_sort(list(DISTINCT v.job_name) FILTER (WHERE v.job_name IS NOT NULL)), []) AS jobs
         FROM spans x JOIN v ON v.party_id = x.party_id AND v.s <= x.d AND x.d <= v.e GROUP BY x.party_id, x.d, x.nxt),
marked AS (SELECT *, CASE WHEN lag(nxt) OVER w = d AND lag(assignments) OVER w = assignments
                 AND lag(legal_entities) OVER w = legal_entities AND lag(departments) OVER w = departments
                 AND lag(jobs) OVER w = jobs THEN 0 ELSE 1 END AS fresh
           FROM held WINDOW w AS (PARTITION BY party_id ORDER BY d)),
runs AS (SELECT *, sum(fresh) OVER (PARTITION BY party_id ORDER BY d) AS run FROM marked)
SELECT party_id, min(d) AS date_from, CAST(max(nxt) - INTERVAL 1 DAY AS DATE) AS date_to, any_value(assignments),
       any_value(legal_entities), any_value(departments), any_value(jobs)
FROM runs GROUP BY party_id, run"""


def late_payroll_monitor_sql(grace_days: int = 30) -> str:
    late = f"entry_ts > CAST(last_day(payment_day_dt) + {grace_days + 1} AS TIMESTAMP)"
    return f"""
SELECT {PAY_MONTH} AS pay_month, count(*) AS entries, count(*) FILTER (WHERE {late}) AS late_entries,
       CAST(coalesce(sum(amount) FILTER (WHERE {late}), 0) AS DECIMAL(38,2)) AS late_amount
FROM payroll_entries GROUP BY ALL"""


def insights_sql() -> dict[str, str]:
    return {
        "payroll_monthly_totals": PAYROLL_MONTHLY_TOTALS,
        "payroll_by_department": PAYROLL_BY_DEPARTMENT,
        "payroll_bridge": PAYROLL_BRIDGE,
        "employment_record": EMPLOYMENT_RECORD,
        "stream_payroll_monthly_totals": PAYROLL_MONTHLY_TOTALS,
        "stream_late_payroll_monitor": late_payroll_monitor_sql(),
        "unclassified_payment_elements": UNCLASSIFIED_PAYMENT_ELEMENTS,
        "fx_rate_coverage": FX_RATE_COVERAGE,
        "overlapping_assignment_versions": OVERLAPPING_ASSIGNMENT_VERSIONS,
        "outstanding_loan_balances": OUTSTANDING_LOAN_BALANCES,
        "review_salary_uplift": REVIEW_SALARY_UPLIFT,
        "salary_cost_by_legal_entity": SALARY_COST_BY_LEGAL_ENTITY,
        "ingest_payroll_entries": INGEST_PAYROLL_ENTRIES,
        "ingest_assignment_versions": INGEST_ASSIGNMENT_VERSIONS,
    }
