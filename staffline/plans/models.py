"""Predictive reports: termination risk and headcount forecast.

Both build their training data with ordinary DataFrame joins and aggregates
over the whole snapshot history, so the work is partitioned by Spark; the
risk model is fitted with Spark ML's distributed logistic regression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline import config
from staffline.functions.columns import is_live, month_id, month_id_start, period_month_index

RISK_FEATURES = [
    "tenure_months", "headcount", "is_intern", "is_maternity", "is_outstaff", "posts", "dept_headcount_log",
    "salary_log", "salary_change_3m", "reviews_12m", "months_since_review", "assignments",
]


def _month_name(index: F.Column) -> F.Column:
    """'YYYY-MM' of a month index (months since year 0, January = 1)."""
    y = F.floor((index - 1) / 12)
    m = index - y * 12
    return F.format_string("%04d-%02d", y.cast("int"), m.cast("int"))


def person_months(stored: DataFrame) -> DataFrame:
    """One row per person and month present (live headcount > 0), with post attributes."""
    live = stored.where(is_live(F.col("data_type")) & F.col("party_id").isNotNull() & (F.col("actual_headcount") > 0))
    return live.groupBy("party_id", "period_name").agg(
        F.max("login").alias("login"),
        F.sum("actual_headcount").cast("double").alias("headcount"),
        F.max("is_intern").cast("double").alias("is_intern"),
        F.max("is_maternity").cast("double").alias("is_maternity"),
        F.max("is_outstaff").cast("double").alias("is_outstaff"),
        F.count(F.lit(1)).cast("double").alias("posts"),
        F.max("leaf_dep_name").alias("leaf_dep_name"),
        F.max("mth_end_dt").alias("mth_end_dt"),
        F.max("mth_id").alias("mth_id"),
    ).withColumn("m", period_month_index(F.col("period_name")))


def risk_training_frame(stored: DataFrame, salary_months: DataFrame, salary_reviews: DataFrame,
                        assignment_versions: DataFrame) -> DataFrame:
    """Features per (person, month) and the label 'gone next month' where the next month is known."""
    pm = person_months(stored)
    # Tenure within the current run of consecutive months (gaps-and-islands per person,
    # at most one row per month, so each person's window stays small).
    run = F.col("m") - F.row_number().over(Window.partitionBy("party_id").orderBy("m"))
    pm = pm.withColumn("_run", run).withColumn(
        "tenure_months", F.row_number().over(Window.partitionBy("party_id", "_run").orderBy("m")).cast("double"))
    nxt = pm.select("party_id", (F.col("m") - 1).alias("m"), F.lit(1).alias("_next"))
    last_m = stored.agg(F.max(period_month_index(F.col("period_name"))).alias("last_m"))
    dept = pm.groupBy("period_name", "leaf_dep_name").agg(F.sum("headcount").alias("_dept_hc"))
    salary = salary_months.groupBy("login", "mth_id").agg(F.sum("salary_amount").cast("double").alias("_sal"))
    # Salary three months earlier, keyed by the later month.
    sal_prev = salary.select("login", month_id(F.add_months(month_id_start(F.col("mth_id")), 3)).alias("mth_id"),
                             F.col("_sal").alias("_sal_3m"))
    # Reviews and assignments grow with the staff, but their files pack so well that Spark takes them
    # for small and would broadcast them through the driver; hence the merge joins.
    reviews = salary_reviews.where(F.col("status").isin(config.REVIEW_APPROVED, config.REVIEW_ANNOUNCED)) \
        .select(F.col("subject_login").alias("login"), "review_start_date").hint("merge")
    rv = pm.select("party_id", "m", "login", "mth_end_dt").join(reviews, "login").where(
        F.col("review_start_date") <= F.col("mth_end_dt")).groupBy("party_id", "m").agg(
        F.count(F.when(F.col("review_start_date") > F.add_months(F.col("mth_end_dt"), -12), 1))
        .cast("double").alias("reviews_12m"),
        F.min(F.months_between(F.col("mth_end_dt"), F.col("review_start_date"))).alias("months_since_review"))
    asg = assignment_versions.where(F.col("assignment_status_type_id") != config.TERMINATED_STATUS) \
        .select("party_id", "assignment_id", "effective_start_date", "effective_end_date").hint("merge")
    na = pm.select("party_id", "m", "mth_end_dt").join(asg, "party_id").where(
        (F.col("effective_start_date") <= F.col("mth_end_dt")) & (F.col("mth_end_dt") <= F.col("effective_end_date"))
    ).groupBy("party_id", "m").agg(F.countDistinct("assignment_id").cast("double").alias("assignments"))
    out = (
        pm.join(nxt, ["party_id", "m"], "left")
        .crossJoin(F.broadcast(last_m))  # one row
        .join(dept, ["period_name", "leaf_dep_name"], "left")
        .join(salary, ["login", "mth_id"], "left")
        .join(sal_prev, ["login", "mth_id"], "left")
        .join(rv, ["party_id", "m"], "left")
        .join(na, ["party_id", "m"], "left")
    )
    return out.select(
        "party_id", "login", "period_name", "m",
        F.when(F.col("m") < F.col("last_m"), F.when(F.col("_next").isNull(), 1.0).otherwise(0.0)).alias("label"),
        "tenure_months", "headcount", "is_intern", "is_maternity", "is_outstaff", "posts",
        F.log1p(F.coalesce(F.col("_dept_hc"), F.lit(0.0))).alias("dept_headcount_log"),
        F.log1p(F.greatest(F.coalesce(F.col("_sal"), F.lit(0.0)), F.lit(0.0))).alias("salary_log"),
        F.coalesce(F.when(F.col("_sal_3m") > 0, F.col("_sal") / F.col("_sal_3m") - 1), F.lit(0.0))
        .alias("salary_change_3m"),
        F.coalesce(F.col("reviews_12m"), F.lit(0.0)).alias("reviews_12m"),
        F.coalesce(F.col("months_since_review"), F.lit(99.0)).alias("months_since_review"),
        F.coalesce(F.col("assignments"), F.lit(0.0)).alias("assignments"),
    )


def fit_termination_risk(frame: DataFrame, holdout_months: int = 3, max_iter: int = 50):
    """Fits the risk model on all labelled months except the last ``holdout_months``.

    Returns ``(model, metrics)``; metrics hold the hold-out area under the ROC
    curve and the share of terminations in training and hold-out data.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    labelled = frame.where(F.col("label").isNotNull())
    cut = labelled.agg(F.max("m")).collect()[0][0]
    if cut is None:
        raise ValueError("no labelled months to learn from")
    split = cut - holdout_months + 1
    train = labelled.where(F.col("m") < split)
    test = labelled.where(F.col("m") >= split)
    rate = train.agg(F.avg("label")).collect()[0][0] or 0.0
    # Balance the classes: terminations are rare.
    weight = F.when(F.col("label") == 1.0, F.lit(0.5 / max(rate, 1e-6))).otherwise(F.lit(0.5 / max(1 - rate, 1e-6)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=RISK_FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="_w", maxIter=max_iter,
                           regParam=0.01),
    ])
    model = pipeline.fit(train.withColumn("_w", weight))
    auc = None
    if test.limit(1).count() and test.where("label = 1").limit(1).count():
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction") \
            .evaluate(model.transform(test))
    return model, {"holdout_auc": auc, "train_rate": rate, "holdout_from_month": split}


def termination_risk(frame: DataFrame, model) -> DataFrame:
    """Scores people present in the latest month: probability of leaving next month."""
    from pyspark.ml.functions import vector_to_array

    latest = frame.where(F.col("label").isNull())
    return model.transform(latest).select(
        "party_id", "login", "period_name",
        vector_to_array(F.col("probability"))[1].alias("termination_risk"),
        "tenure_months", "salary_log", "reviews_12m",
    )


def headcount_forecast(stored: DataFrame, history_months: int | None = None, horizon: int = 12) -> DataFrame:
    """Linear-trend forecast of live headcount per department for the next ``horizon`` months.

    The least-squares line of each department's months (all since the first of
    any department, or the last ``history_months``) is computed from sums (n, sum x, sum y, sum xy, sum xx), so the fit
    is one aggregate; months without rows count as zero headcount.
    """
    live = stored.where(is_live(F.col("data_type")))
    monthly = live.groupBy("leaf_dep_name", period_month_index(F.col("period_name")).alias("m")) \
        .agg(F.coalesce(F.sum("actual_headcount"), F.lit(0)).cast("double").alias("y"))
    span = F.lit(history_months) if history_months else F.max("m") - F.min("m") + 1
    bounds = monthly.agg(F.max("m").alias("last_m"), span.alias("months"))
    window = monthly.crossJoin(F.broadcast(bounds)).where(F.col("m") > F.col("last_m") - F.col("months"))
    # Departments present in the window, with every month of the window (missing months are 0).
    depts = window.select("leaf_dep_name", "last_m", "months").distinct()
    grid = depts.select("leaf_dep_name", "last_m", F.explode(
        F.sequence(F.col("last_m") - F.col("months") + 1, F.col("last_m"))).alias("m"))
    known = window.select(F.col("leaf_dep_name").alias("_dep"), F.col("m").alias("_m"), "y")
    series = grid.join(known, F.col("leaf_dep_name").eqNullSafe(F.col("_dep")) & (F.col("m") == F.col("_m")), "left") \
        .withColumn("y", F.coalesce("y", F.lit(0.0))).withColumn("x", (F.col("m") - F.col("last_m")).cast("double"))
    fit = series.groupBy("leaf_dep_name", "last_m").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("trend_per_month", slope).withColumn(
        "level", (F.col("sy") - F.col("trend_per_month") * F.col("sx")) / F.col("n"))
    out = fit.select("leaf_dep_name", "last_m", "trend_per_month", "level",
                     F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    return out.select(
        "leaf_dep_name",
        _month_name(F.col("last_m") + F.col("horizon")).alias("period_name"),
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(F.col("level") + F.col("trend_per_month") * F.col("horizon"), F.lit(0.0))
        .alias("forecast_headcount"),
        "trend_per_month",
    )
