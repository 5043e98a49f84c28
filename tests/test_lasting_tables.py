"""Tables that outlive a run: movement history, the refresh log, and published statements."""

from __future__ import annotations

import datetime as dt
import os
from pyspark.sql import functions as F

from staffline import jobs
from staffline.plans.statement_view import edition_name, publish_edition

NOW = dt.datetime(2027, 1, 10)


def test_only_written_periods_are_logged(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    jobs.refresh_headcount(spark, source, NOW, scratch, ["2024-01", "2024-02"])
    later = NOW + dt.timedelta(days=1)
    # The month before January was never refreshed, so January is due again.
    log = {r.period_name: r.insert_date for r in jobs.record_refresh(spark, source, later, scratch).collect()}
    assert log == {"2024-01": later, "2024-02": NOW}
    assert "2024-03" in {r.period_name for r in jobs.stale_periods(spark, source, later, scratch).collect()}


def test_a_published_name_shows_the_latest_edition(spark, data_root):
    name = "published_for_the_test"
    # Made-up statements with the columns that the comparison reads.
    edition = lambda rows: spark.createDataFrame(rows, "login string, income int").select("login", F.col("income").cast("decimal(38,2)").alias("income_eff_sum_1"))
    old, new = dt.date(2024, 1, 15), dt.date(2024, 2, 15)
    publish_edition(edition([("ann", 1), ("bob", 2), ("bob", 2), ("cy", None)]), name, old)
    publish_edition(edition([("bob", 3), ("cy", None), ("dee", 4)]), name, new)
    changes = jobs.edition_changes(spark, name, old, new).collect()
    assert {r.login: r.change for r in changes} == {"ann": "removed", "bob": "changed", "cy": "same", "dee": "added"}
    assert spark.table(name).count() == 3 and spark.table(edition_name(name, old)).count() == 4
    publish_edition(edition([("bob", 5)]), name, new)
    assert [r.login for r in spark.table(name).collect()] == ["bob"] and spark.table(edition_name(name, old)).count() == 4
    described = {r.col_name: r.comment for r in spark.sql(f"DESCRIBE {name}").collect()}
    assert described["login"] == "Employee login" and "total income" in described["income_eff_sum_1"]


def test_budget_equals_the_statements_forward_year(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    s = jobs._statement(spark, source, jobs.config.STATEMENT_AS_OF)
    parts = {"salary": ["salary"], "bonus": ["bonus"], "signup": ["signup", "signup2"], "vesting": ["vest"]}
    forward = [sum(F.coalesce(f"{p}_eff_sum_01", F.lit(0)) for p in some).alias(c) for c, some in parts.items()]
    pairs = jobs._entity_currencies(s)
    want = pairs.join(s._parts_by_login().select("login", *forward), "login").agg(*[F.sum(c) for c in parts]).first()
    got = jobs.compensation_budget(spark, source).agg(*[F.sum(c) for c in parts]).first()
    assert all(abs((a or 0) - (b or 0)) < 1 for a, b in zip(got, want, strict=True)) and want[0] > 0
