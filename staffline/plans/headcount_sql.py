"""Reference SQL (DuckDB dialect) for the headcount movement reports.

A plain-SQL statement of the movement rules, period by period, used by the
tests to check the Spark plans: stored snapshot, predecessor calendar, delta
and reversal rows, person causes and the reports built on them.
"""

from __future__ import annotations

import datetime as dt

SNAPSHOT_COLUMNS = [
    "period_name", "mth_id", "mth_desc_us", "mth_start_dt", "mth_end_dt", "year_id", "party_id", "login",
    "full_name", "assignment_id", "position_id", "position_name", "position_num", "bp_status_code",
    "location_name_ru", "assign_job_name", "assign_staff_rate", "leaf_dep_name", "dep_name_l2",
    "department_concat_hier", "segment1", "segment1_name", "actual_headcount", "bo_id", "bp_list", "data_type",
    "is_maternity", "is_intern", "is_outstaff", "status", "insert_date", "cause", "gl_actual_headcount_delta",
    "concat_key",
]
CAL = ["mth_id", "mth_desc_us", "mth_start_dt", "mth_end_dt", "year_id"]
LIVE = "(data_type IS NOT NULL AND data_type <> 'сторно')"
KEY_MATCH = ("coalesce({a}.assignment_id, 0) = coalesce({b}.assignment_id, 0) "
             "AND coalesce({a}.concat_key, ' ') = coalesce({b}.concat_key, ' ')")


def _ctes(loaded: str, targets: str) -> dict[str, str]:
    """CTEs of the movement; ``loaded`` and ``targets`` are SELECTs of period names."""
    cols = ", ".join(SNAPSHOT_COLUMNS)
    c: dict[str, str] = {}
    c["keyed"] = f"""
SELECT *, count(*) OVER (PARTITION BY period_name, coalesce(assignment_id, 0), coalesce(concat_key, ' ')) AS n
FROM (SELECT DISTINCT {cols} FROM headcount_rows)"""
    c["stored"] = f"SELECT {cols} FROM keyed WHERE n = 1"
    c["loaded"] = loaded
    c["previous_period"] = """
SELECT period_name, lag(period_name) OVER (ORDER BY py, pn, period_name) AS prev_period_name,
       mth_id, mth_desc_us, mth_start_dt, mth_end_dt, year_id
FROM (SELECT period_name, min(period_year) AS py, min(period_num) AS pn, min(mth_id) AS mth_id,
             min(mth_desc_us) AS mth_desc_us, min(start_date) AS mth_start_dt, min(end_date) AS mth_end_dt,
             min(year_id) AS year_id
      FROM ledger_periods WHERE period_set_name = 'Бухгалтерский' AND adjustment_period_flag = 'N'
      GROUP BY period_name)"""
    c["targets"] = f"""
SELECT t.period_name, p.prev_period_name, p.mth_id, p.mth_desc_us, p.mth_start_dt, p.mth_end_dt, p.year_id,
       coalesce(p.prev_period_name IN (SELECT period_name FROM loaded), FALSE) AS q_loaded
FROM (SELECT DISTINCT period_name FROM ({targets})) t LEFT JOIN previous_period p ON p.period_name = t.period_name"""
    c["prev_rows"] = """
SELECT s.*, t.period_name AS p FROM stored s JOIN targets t ON s.period_name = t.prev_period_name
WHERE t.q_loaded"""
    delta_cols = ", ".join(f"c.{x}" for x in SNAPSHOT_COLUMNS if x not in ("cause", "gl_actual_headcount_delta",
                                                                           "concat_key"))
    c["delta_rows"] = f"""
SELECT {delta_cols}, CAST(NULL AS VARCHAR) AS cause,
  CAST(CASE WHEN t.q_loaded THEN coalesce(c.actual_headcount - q.actual_headcount, c.actual_headcount) END
       AS DECIMAL(9,4)) AS gl_actual_headcount_delta,
  c.concat_key, FALSE AS is_reversal
FROM stored c JOIN targets t ON t.period_name = c.period_name
LEFT JOIN prev_rows q ON q.p = c.period_name AND {KEY_MATCH.format(a='q', b='c')}"""
    rev = []
    for x in SNAPSHOT_COLUMNS:
        if x == "period_name":
            rev.append("q.p AS period_name")
        elif x in CAL:
            rev.append(f"t.{x}")
        elif x == "actual_headcount":
            rev.append("CAST(0 AS DECIMAL(9,4)) AS actual_headcount")
        elif x == "data_type":
            rev.append("'сторно' AS data_type")
        elif x == "cause":
            rev.append("CAST(NULL AS VARCHAR) AS cause")
        elif x == "gl_actual_headcount_delta":
            rev.append("CAST(-q.actual_headcount AS DECIMAL(9,4)) AS gl_actual_headcount_delta")
        else:
            rev.append(f"q.{x}")
    c["reversal_rows"] = f"""
SELECT {', '.join(rev)}, TRUE AS is_reversal
FROM prev_rows q JOIN targets t ON t.period_name = q.p
WHERE q.actual_headcount <> 0
  AND NOT EXISTS (SELECT 1 FROM stored c WHERE c.period_name = q.p AND {KEY_MATCH.format(a='q', b='c')})"""
    c["moves"] = "SELECT * FROM delta_rows UNION ALL SELECT * FROM reversal_rows"
    c["person_profile"] = f"""
SELECT period_name, party_id, CAST(sum(is_intern) AS BIGINT) AS intern_sum,
  CAST(sum(is_maternity) AS BIGINT) AS maternity_sum, CAST(sum(is_outstaff) AS BIGINT) AS outstaff_sum,
  CAST(sum(actual_headcount) AS DECIMAL(38,4)) AS headcount_sum,
  coalesce(list_sort(list_distinct(list_filter(
      flatten(list(string_split(bp_list, ';')) FILTER (WHERE bp_list IS NOT NULL)), lambda x: x <> ''))),
    []) AS bp_tokens
FROM stored WHERE {LIVE} AND party_id IS NOT NULL GROUP BY period_name, party_id"""
    c["changed"] = """
SELECT DISTINCT m.period_name, m.party_id FROM moves m JOIN targets t ON t.period_name = m.period_name
WHERE t.q_loaded AND m.party_id IS NOT NULL AND m.gl_actual_headcount_delta <> 0"""
    c["persons"] = """
SELECT ch.period_name, ch.party_id,
  CASE WHEN cp.party_id IS NULL THEN 'termination'
       WHEN qp.party_id IS NULL THEN 'hire'
       WHEN cp.intern_sum = 0 AND qp.intern_sum > 0 THEN 'intern_to_staff'
       WHEN cp.intern_sum > 0 AND qp.intern_sum = 0 THEN 'staff_to_intern'
       WHEN cp.maternity_sum > 0 AND qp.maternity_sum = 0 THEN 'maternity_start'
       WHEN cp.maternity_sum = 0 AND qp.maternity_sum > 0 THEN 'maternity_end'
       WHEN cp.outstaff_sum = 0 AND qp.outstaff_sum > 0 THEN 'outstaff_to_staff'
       WHEN cp.outstaff_sum > 0 AND qp.outstaff_sum = 0 THEN 'staff_to_outstaff'
       WHEN coalesce(cp.headcount_sum <> qp.headcount_sum, FALSE) THEN 'headcount_change'
       WHEN len(cp.bp_tokens) > 0 AND cp.bp_tokens = qp.bp_tokens THEN 'transfer_with_budget'
       ELSE 'transfer_without_budget' END AS cause,
  cp.party_id IS NULL AS is_termination, qp.party_id IS NULL AS is_hire
FROM changed ch JOIN targets t ON t.period_name = ch.period_name
LEFT JOIN person_profile cp ON cp.period_name = ch.period_name AND cp.party_id = ch.party_id
LEFT JOIN person_profile qp ON qp.period_name = t.prev_period_name AND qp.party_id = ch.party_id"""
    c["hires"] = "SELECT period_name, party_id, 'hire' AS cause FROM persons WHERE is_hire"
    c["terminations"] = "SELECT period_name, party_id, 'termination' AS cause FROM persons WHERE is_termination"
    c["transition_causes"] = ("SELECT period_name, party_id, cause FROM persons "
                              "WHERE NOT is_hire AND NOT is_termination")
    c["replacement_suffix"] = """
SELECT p.period_name, p.party_id,
  CASE WHEN sum(instr(upper(s.bp_status_code), 'REPLACEMENT')) IS NULL
         OR sum(instr(upper(s.bp_status_code), 'REPLACEMENT')) > 0 THEN 'replacement' ELSE 'new' END
    AS position_kind
FROM (SELECT DISTINCT period_name, party_id, assignment_id, position_id,
             last_day(TRY_CAST(period_name || '-01' AS DATE)) AS mth_end_dt FROM moves
      WHERE party_id IS NOT NULL) p
JOIN position_statuses s ON s.assignment_id = p.assignment_id AND s.position_id = p.position_id
 AND s.date_from <= p.mth_end_dt AND p.mth_end_dt <= s.date_to
GROUP BY p.period_name, p.party_id"""
    mcols = ", ".join(
        "CASE WHEN k.position_kind IS NULL THEN pe.cause ELSE pe.cause || ' ' || k.position_kind END AS cause"
        if x == "cause" else f"m.{x}" for x in SNAPSHOT_COLUMNS)
    c["headcount_movement"] = f"""
SELECT {mcols} FROM moves m
LEFT JOIN persons pe ON pe.period_name = m.period_name AND pe.party_id = m.party_id
LEFT JOIN replacement_suffix k ON k.period_name = m.period_name AND k.party_id = m.party_id"""
    return c


_FINAL = {
    "previous_period": "SELECT * FROM previous_period",
    "headcount_delta": ("SELECT period_name, assignment_id, concat_key, party_id, actual_headcount, "
                        "gl_actual_headcount_delta FROM delta_rows"),
    "reversal_rows": f"SELECT {', '.join(SNAPSHOT_COLUMNS)} FROM reversal_rows",
    "person_profile": "SELECT * FROM person_profile",
    "hires": "SELECT * FROM hires",
    "terminations": "SELECT * FROM terminations",
    "transition_causes": "SELECT * FROM transition_causes",
    "replacement_suffix": "SELECT * FROM replacement_suffix",
    "manual_adjustments": ("SELECT period_name, assignment_id, concat_key, data_type, 'manual_adjustment' AS cause "
                           "FROM moves WHERE FALSE"),
    "headcount_movement": "SELECT * FROM headcount_movement",
    "load_snapshot": "SELECT * FROM stored",
    "movement_by_cause": """
SELECT period_name, split_part(cause, ' ', 1) AS cause_code, count(*) AS row_count,
       CAST(sum(gl_actual_headcount_delta) AS DECIMAL(38,4)) AS delta
FROM headcount_movement GROUP BY ALL""",
    "headcount_reconciliation": """
SELECT period_name, opening, closing, delta_sum, CAST(closing - opening - delta_sum AS DECIMAL(38,4)) AS gap
FROM (
  SELECT t.period_name,
    CAST(coalesce((SELECT sum(actual_headcount) FROM stored s WHERE s.period_name = t.prev_period_name), 0)
         AS DECIMAL(38,4)) AS opening,
    CAST(coalesce((SELECT sum(actual_headcount) FROM stored s WHERE s.period_name = t.period_name), 0)
         AS DECIMAL(38,4)) AS closing,
    CAST(coalesce((SELECT sum(gl_actual_headcount_delta) FROM headcount_movement m
                   WHERE m.period_name = t.period_name), 0) AS DECIMAL(38,4)) AS delta_sum
  FROM targets t WHERE t.q_loaded)""",
    "headcount_by_department": f"""
SELECT period_name, segment1_name, leaf_dep_name,
       CAST(coalesce(sum(actual_headcount), 0) AS DECIMAL(38,4)) AS headcount,
       count(DISTINCT party_id) AS people, count(*) AS row_count
FROM stored WHERE {LIVE} GROUP BY ALL""",
    "turnover_by_department": f"""
SELECT period_name, leaf_dep_name, hires, terminations, avg_headcount,
  CAST(CASE WHEN avg_headcount <> 0 THEN round(CAST(terminations AS DECIMAL(38,0))
       / avg_headcount, 6) END AS DECIMAL(38,6)) AS turnover
FROM (
  SELECT d.period_name, d.leaf_dep_name,
    (SELECT count(DISTINCT m.party_id) FROM headcount_movement m
      WHERE m.period_name = d.period_name AND m.leaf_dep_name IS NOT DISTINCT FROM d.leaf_dep_name
        AND starts_with(m.cause, 'hire') AND m.data_type IS DISTINCT FROM 'сторно') AS hires,
    (SELECT count(DISTINCT m.party_id) FROM headcount_movement m
      WHERE m.period_name = d.period_name AND m.leaf_dep_name IS NOT DISTINCT FROM d.leaf_dep_name
        AND starts_with(m.cause, 'termination') AND m.data_type = 'сторно') AS terminations,
    CAST((coalesce((SELECT sum(actual_headcount) FROM stored s WHERE s.period_name = t.prev_period_name
                      AND s.leaf_dep_name IS NOT DISTINCT FROM d.leaf_dep_name AND {LIVE}), 0)
        + coalesce((SELECT sum(actual_headcount) FROM stored s WHERE s.period_name = t.period_name
                      AND s.leaf_dep_name IS NOT DISTINCT FROM d.leaf_dep_name AND {LIVE}), 0)) / 2
         AS DECIMAL(38,4)) AS avg_headcount
  FROM (SELECT DISTINCT t.period_name, s.leaf_dep_name FROM targets t JOIN stored s
          ON (s.period_name = t.period_name OR s.period_name = t.prev_period_name) AND {LIVE.replace('data_type', 's.data_type')}
        WHERE t.q_loaded) d
  JOIN targets t ON t.period_name = d.period_name)""",
    "hires_by_position_kind": """
SELECT h.period_name, k.position_kind, count(DISTINCT h.party_id) AS people
FROM (SELECT DISTINCT period_name, party_id FROM headcount_movement
      WHERE starts_with(cause, 'hire') AND party_id IS NOT NULL) h
LEFT JOIN replacement_suffix k ON k.period_name = h.period_name AND k.party_id = h.party_id
GROUP BY ALL""",
    "employment_spells": f"""
SELECT party_id, arg_min(period_name, m) AS first_period, arg_max(period_name, m) AS last_period,
       count(*) AS months
FROM (SELECT party_id, period_name, m, m - row_number() OVER (PARTITION BY party_id ORDER BY m) AS run
      FROM (SELECT DISTINCT party_id, period_name,
                   CAST(substr(period_name, 1, 4) AS INTEGER) * 12 + CAST(substr(period_name, 6, 2) AS INTEGER) AS m
            FROM stored WHERE {LIVE} AND party_id IS NOT NULL AND actual_headcount > 0))
GROUP BY party_id, run""",
    "retention_by_hire_cohort": f"""
SELECT cohort, (CAST(substr(m, 1, 4) AS INTEGER) - CAST(substr(cohort, 1, 4) AS INTEGER)) * 12
         + CAST(substr(m, 6, 2) AS INTEGER) - CAST(substr(cohort, 6, 2) AS INTEGER) AS months_since,
       count(DISTINCT party_id) AS hired, count(DISTINCT party_id) FILTER (WHERE here) AS employed,
       CAST((2 * 1000000 * count(DISTINCT party_id) FILTER (WHERE here) + count(DISTINCT party_id))
            // (2 * count(DISTINCT party_id)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) AS retention
FROM (SELECT p.party_id, p.cohort, t.m, EXISTS (SELECT 1 FROM stored s WHERE s.party_id = p.party_id
               AND s.period_name = t.m AND {LIVE}) AS here
      FROM (SELECT party_id, min(period_name) AS cohort FROM stored WHERE {LIVE} AND party_id IS NOT NULL GROUP BY ALL) p
      JOIN (SELECT DISTINCT period_name AS m FROM stored) t ON t.m >= p.cohort
      WHERE p.cohort <> (SELECT min(period_name) FROM stored))
GROUP BY ALL""",
    "snapshot_assignment_gaps": f"""
SELECT coalesce(a.period_name, b.period_name) AS period_name, coalesce(a.assignment_id, b.assignment_id) AS assignment_id,
       CASE WHEN b.period_name IS NULL THEN 'missing' ELSE 'not_active' END AS issue, b.headcount
FROM (SELECT DISTINCT period_name, assignment_id FROM assignment_versions
      JOIN (SELECT DISTINCT period_name, last_day(CAST(period_name || '-01' AS DATE)) AS e FROM stored)
        ON effective_start_date <= e AND e <= effective_end_date WHERE assignment_status_type_id <> 3) a
FULL JOIN (SELECT period_name, assignment_id, CAST(sum(actual_headcount) AS DECIMAL(38,4)) AS headcount
           FROM stored WHERE {LIVE} AND assignment_id IS NOT NULL GROUP BY ALL) b
  ON a.period_name = b.period_name AND a.assignment_id = b.assignment_id
WHERE a.period_name IS NULL OR b.period_name IS NULL""",
    "department_transfers": f"""
SELECT * FROM (WITH d AS (SELECT DISTINCT period_name, party_id, leaf_dep_name FROM stored WHERE {LIVE} AND party_id IS NOT NULL)
SELECT t.period_name, q.leaf_dep_name AS from_department, p.leaf_dep_name AS to_department,
       count(DISTINCT p.party_id) AS people
FROM targets t JOIN d p ON p.period_name = t.period_name
JOIN d q ON q.period_name = t.prev_period_name AND q.party_id = p.party_id
WHERE t.q_loaded
  AND NOT EXISTS (SELECT 1 FROM d x WHERE x.period_name = t.period_name AND x.party_id = p.party_id
                    AND x.leaf_dep_name IS NOT DISTINCT FROM q.leaf_dep_name)
  AND NOT EXISTS (SELECT 1 FROM d x WHERE x.period_name = t.prev_period_name AND x.party_id = p.party_id
                    AND x.leaf_dep_name IS NOT DISTINCT FROM p.leaf_dep_name)
GROUP BY ALL)""",
    "headcount_rollup": f"""
SELECT period_name, level, CASE WHEN level > 0 THEN array_to_string(names[1:level], ' / ') END AS unit_path,
       CASE WHEN level > 0 THEN names[level] END AS unit_name,
       CAST(coalesce(sum(actual_headcount), 0) AS DECIMAL(38,4)) AS headcount, count(DISTINCT party_id) AS people
FROM (SELECT *, CAST(unnest(range(0, coalesce(len(names), 0) + 1)) AS INTEGER) AS level
      FROM (SELECT *, string_split(department_concat_hier, ' / ') AS names FROM stored WHERE {LIVE}))
GROUP BY ALL""",
    "headcount_movement_history": "SELECT * FROM headcount_movement",
    "duplicate_snapshot_keys": f"""
SELECT period_name, min(assignment_id) AS assignment_id, min(concat_key) AS concat_key,
       count(*) AS copies, count(DISTINCT h) AS variants
FROM (SELECT *, hash({', '.join(SNAPSHOT_COLUMNS)}) AS h FROM headcount_rows)
GROUP BY period_name, coalesce(assignment_id, 0), coalesce(concat_key, ' ') HAVING count(*) > 1""",
}


def headcount_sql() -> dict[str, str]:
    """Report name -> DuckDB SQL over every month present in ``headcount_rows``."""
    ctes = _ctes("SELECT DISTINCT period_name FROM headcount_rows", "SELECT period_name FROM loaded")
    body = ",\n".join(f"{n} AS MATERIALIZED (\n{q.strip()}\n)" for n, q in ctes.items())
    return {name: f"WITH {body}\n{final.strip()}" for name, final in _FINAL.items()}


def refresh_sql(now: dt.datetime) -> dict[str, str]:
    """Period selection and a first refresh (empty log) at clock ``now``."""
    latest = f"""
SELECT period_name, start_date, closing_status, last_update_date FROM (
  SELECT *, row_number() OVER (PARTITION BY period_name ORDER BY last_update_date DESC NULLS FIRST,
                               (closing_status = 'O') DESC, start_date) AS rn
  FROM ledger_periods
  WHERE application_id IN (801, 101) AND adjustment_period_flag = 'N' AND start_date >= DATE '2012-01-01'
    AND CAST(end_date AS TIMESTAMP) < TIMESTAMP '{now}' AND closing_status IN ('O', 'C')) WHERE rn = 1"""
    # With an empty refresh log every open or closed period is stale.
    stale = "SELECT period_name, start_date FROM latest"
    to_refresh = """
SELECT period_name, start_date, CAST(row_number() OVER (ORDER BY start_date, period_name) AS INTEGER)
  AS refresh_order
FROM latest WHERE period_name IN (
  SELECT period_name FROM stale
  UNION SELECT nxt FROM (SELECT period_name, lead(period_name) OVER (ORDER BY start_date, period_name) AS nxt
                         FROM latest) WHERE period_name IN (SELECT period_name FROM stale) AND nxt IS NOT NULL)"""
    head = f"latest AS ({latest}),\nstale AS ({stale}),\nto_refresh AS ({to_refresh})"
    out = {
        "latest_period_status": f"WITH {head}\nSELECT * FROM latest",
        "stale_periods": f"WITH {head}\nSELECT * FROM stale",
        "periods_to_refresh": f"WITH {head}\nSELECT * FROM to_refresh",
        "record_refresh": f"WITH {head}\nSELECT period_name, TIMESTAMP '{now}' AS insert_date FROM to_refresh",
    }
    ctes = _ctes("SELECT period_name FROM to_refresh", "SELECT period_name FROM to_refresh")
    body = ",\n".join(f"{n} AS MATERIALIZED (\n{q.strip()}\n)" for n, q in ctes.items())
    out["refresh_headcount"] = f"WITH {head},\n{body}\nSELECT * FROM headcount_movement"
    return out
