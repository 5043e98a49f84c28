"""Reports on how people join, move and stay, from the monthly snapshots and the assignment history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline import config
from staffline.functions.columns import is_live, period_month_index
from staffline.operators.temporal import interval_join
from staffline.plans.headcount import SUM_HEAD, period_targets, previous_period
from staffline.session import dealt

#: Snapshot columns that each report reads; the first three tell which rows are stored.
GAP_COLUMNS = ("period_name", "assignment_id", "concat_key", "data_type", "actual_headcount")
RETENTION_COLUMNS = ("period_name", "assignment_id", "concat_key", "data_type", "party_id")
TRANSFER_COLUMNS = (*RETENTION_COLUMNS, "leaf_dep_name")
ROLLUP_COLUMNS = (*RETENTION_COLUMNS, "department_concat_hier", "actual_headcount")

UNIT_SEPARATOR = " / "


def _live(stored: DataFrame) -> DataFrame:
    return stored.where(is_live(F.col("data_type")))


def retention_by_hire_cohort(stored: DataFrame) -> DataFrame:
    """How many of the people who joined in a month are employed in it and in each later one.

    People of the earliest stored month joined at an unknown time and belong to no cohort.
    One aggregate per person yields all their months, at most one for each calendar month.
    """
    months = stored.select("period_name").distinct()
    first = months.agg(F.min("period_name").alias("first"))  # one row
    people = (
        _live(stored).where(F.col("party_id").isNotNull())
        .groupBy("party_id").agg(F.collect_set("period_name").alias("months"))
        .select(F.array_min("months").alias("cohort"), "months")
        .join(F.broadcast(first), F.col("cohort") != F.col("first"))
    )
    employed = people.select("cohort", F.explode("months").alias("period_name")) \
        .groupBy("cohort", "period_name").agg(F.count(F.lit(1)).alias("employed"))
    hired = employed.where(F.col("cohort") == F.col("period_name")).select("cohort", F.col("employed").alias("hired"))
    # A row for each pair of calendar months, those in which all have left included.
    grid = hired.join(F.broadcast(months), F.col("period_name") >= F.col("cohort"))
    counted = grid.join(employed, ["cohort", "period_name"], "left") \
        .withColumn("employed", F.coalesce("employed", F.lit(0)))
    share = F.col("employed").cast("decimal(19,0)") / F.col("hired").cast("decimal(19,0)")
    return counted.select(
        "cohort", (period_month_index(F.col("period_name")) - period_month_index(F.col("cohort"))).alias("months_since"),
        "hired", "employed", F.round(share, 6).cast("decimal(38,6)").alias("retention"))


def snapshot_assignment_gaps(stored: DataFrame, assignment_versions: DataFrame) -> DataFrame:
    """Assignments that are active at a month's end but not in its snapshot, or the other way round.

    Both sides are stacked and aggregated once per month and assignment, so repeated and
    overlapping versions count once and neither side is joined with the other.
    """
    month_end = F.last_day(F.to_date(F.concat("period_name", F.lit("-01"))))
    months = stored.select("period_name").distinct().withColumn("_end", month_end)
    active = (
        assignment_versions.where(F.col("assignment_status_type_id") != config.TERMINATED_STATUS)
        .select("assignment_id", "effective_start_date", "effective_end_date").distinct()
        .join(F.broadcast(months), F.col("_end").between(F.col("effective_start_date"), F.col("effective_end_date")))
        .select("period_name", "assignment_id", F.lit(True).alias("active"), F.lit(None).cast(SUM_HEAD).alias("hc"))
    )
    counted = _live(stored).where(F.col("assignment_id").isNotNull()).select(
        "period_name", "assignment_id", F.lit(False).alias("active"), F.col("actual_headcount").cast(SUM_HEAD).alias("hc"))
    both = active.unionByName(counted).groupBy("period_name", "assignment_id").agg(
        F.max("active").alias("active"), F.min("active").alias("only_active"), F.sum("hc").cast(SUM_HEAD).alias("headcount"))
    return both.where(F.col("active") == F.col("only_active")).select(
        "period_name", "assignment_id", F.when(F.col("active"), "missing").otherwise("not_active").alias("issue"), "headcount")


def department_transfers(stored: DataFrame, ledger_periods: DataFrame, loaded: DataFrame) -> DataFrame:
    """People who left one department and joined another from one month to the next.

    Someone with several departments counts in every pair of one left and one joined. A
    missing department name is a department of its own.
    """
    targets = F.broadcast(period_targets(loaded, previous_period(ledger_periods), loaded).where("q_loaded")
                          .select("period_name", "prev_period_name"))
    # A struct, because sets of values drop NULL.
    seen = _live(stored).where(F.col("party_id").isNotNull()) \
        .select("period_name", "party_id", F.struct("leaf_dep_name").alias("unit")).distinct()
    now = seen.join(targets.select("period_name"), "period_name").withColumn("before", F.lit(False))
    before = seen.withColumnRenamed("period_name", "prev_period_name").join(targets, "prev_period_name") \
        .drop("prev_period_name").withColumn("before", F.lit(True))
    units = now.unionByName(before).groupBy("period_name", "party_id").agg(
        F.collect_set(F.when(F.col("before"), F.col("unit"))).alias("old"),
        F.collect_set(F.when(~F.col("before"), F.col("unit"))).alias("new"))
    moved = units.select("period_name", F.explode(F.array_except("old", "new")).alias("left"), "old", "new") \
        .select("period_name", "left", F.explode(F.array_except("new", "old")).alias("joined"))
    return moved.groupBy("period_name", F.col("left.leaf_dep_name").alias("from_department"),
                         F.col("joined.leaf_dep_name").alias("to_department")).agg(F.count(F.lit(1)).alias("people"))


def headcount_rollup(stored: DataFrame) -> DataFrame:
    """Headcount and people of each unit with all units below it; level 0 is the whole organisation.

    Rows are summed per person and path first. With a person's paths in order, those
    that begin with the same units are neighbours, so each path tells how many of its
    units the one before has counted the person in already. People are then summed per
    path, and only distinct paths are unfolded.
    """
    path = F.col("department_concat_hier")
    live = _live(stored)
    people = dealt(live.where(F.col("party_id").isNotNull()), "period_name", "party_id") \
        .groupBy("period_name", path, "party_id").agg(F.sum("actual_headcount").alias("hc"))
    # Rows without a person count nobody, so they needn't meet in one task.
    nobody = live.where(F.col("party_id").isNull()).select(
        "period_name", path, "party_id", F.col("actual_headcount").alias("hc"), F.lit(0).alias("counted"))
    names = F.coalesce(F.split(path, UNIT_SEPARATOR), F.array().cast("array<string>"))
    before = F.lag("names").over(Window.partitionBy("period_name", "party_id").orderBy("names"))
    same = F.zip_with(before, F.col("names"), lambda a, b: a.eqNullSafe(b))
    # Levels in which the person is counted already: none, or level 0 and the units in common.
    somebody = people.withColumn("names", names).withColumn(
        "counted", F.coalesce(F.array_position(same, False), F.lit(0)).cast("int")).drop("names")
    paths = somebody.unionByName(nobody).groupBy("period_name", path, "counted").agg(
        F.sum("hc").alias("hc"), F.count("party_id").alias("people"))
    names = F.split(path, UNIT_SEPARATOR)
    units = F.transform(names, lambda name, i: F.struct(
        (i + 1).alias("level"), F.array_join(F.slice(names, F.lit(1), i + 1), UNIT_SEPARATOR).alias("unit_path"),
        name.alias("unit_name")))
    whole = F.array(F.struct(F.lit(0).alias("level"), F.lit(None).cast("string").alias("unit_path"),
                             F.lit(None).cast("string").alias("unit_name")))
    return (
        paths.withColumn("unit", F.explode(F.when(path.isNull(), whole).otherwise(F.concat(whole, units))))
        .groupBy("period_name", "unit.level", "unit.unit_path", "unit.unit_name")
        .agg(F.coalesce(F.sum("hc"), F.lit(0)).cast(SUM_HEAD).alias("headcount"),
             F.coalesce(F.sum(F.when(F.col("unit.level") >= F.col("counted"), F.col("people"))), F.lit(0)).alias("people"))
    )


def employment_record(assignment_versions: DataFrame) -> DataFrame:
    """Each person's unbroken spans with the same assignments, legal entities, departments and jobs.

    The first days of versions, and the days after their last, cut a person's time into
    spans that each version covers whole or not at all. Neighbouring spans with equal
    lists are joined again.
    """
    start, end = "effective_start_date", "effective_end_date"
    values = {"assignments": "assignment_id", "legal_entities": "legal_entity_name", "departments": "department_name",
              "jobs": "job_name"}
    versions = assignment_versions.where(
        (F.col("assignment_status_type_id") != config.TERMINATED_STATUS) & (F.col(start) <= F.col(end))
    ).select("party_id", start, end, *values.values()).distinct()
    order = Window.partitionBy("party_id").orderBy("date_from")
    spans = versions.select("party_id", F.explode(F.array(F.col(start), F.date_add(end, 1))).alias("date_from")).distinct() \
        .withColumn("date_to", F.date_sub(F.lead("date_from").over(order), 1)).where(F.col("date_to").isNotNull())
    range_ = versions.agg(F.min(start).alias("lo"), F.max(start).alias("hi")).first()
    if range_.lo is None:
        return spans.select("party_id", "date_from", "date_to", F.array().cast("array<bigint>").alias("assignments"),
                            *[F.array().cast("array<string>").alias(c) for c in list(values)[1:]])
    held = interval_join(spans, "date_from", versions.withColumnRenamed("party_id", "_person"), start, end,
                         [("party_id", "_person")], range_.lo, range_.hi, bucket_months=12)
    lists = held.groupBy("party_id", "date_from", "date_to").agg(
        *[F.array_sort(F.collect_set(c)).alias(name) for name, c in values.items()])
    same = F.struct(*values)
    new: Column = ~((F.lag(same).over(order) == same) & (F.date_add(F.lag("date_to").over(order), 1) == F.col("date_from")))
    runs = lists.withColumn("_new", F.coalesce(new, F.lit(True)).cast("int")).withColumn("_run", F.sum("_new").over(order))
    return runs.groupBy("party_id", "_run").agg(
        F.min("date_from").alias("date_from"), F.max("date_to").alias("date_to"), *[F.first(c).alias(c) for c in values]
    ).drop("_run")
