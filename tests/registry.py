"""Every packaged job with its reference SQL, built from the library alone."""

from __future__ import annotations

from staffline import config, jobs
from staffline.plans.compensation_sql import compensation_sql, statement_changes_sql
from staffline.plans.headcount_sql import headcount_sql, refresh_sql
from staffline.plans.insights_sql import insights_sql


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    out.update(compensation_sql(config.STATEMENT_AS_OF))
    out.update(headcount_sql())
    out.update(refresh_sql(config.REFRESH_NOW))
    out.update(insights_sql())
    out["stream_headcount_movement"] = out["headcount_movement"]
    out["publish_statement"] = out["compensation_statement"]
    out["republish_statement"] = statement_changes_sql(config.STATEMENT_AS_OF, config.EARLIER_STATEMENT)
    return out


def job(name: str):
    return getattr(jobs, name)
