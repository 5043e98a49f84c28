"""Loading raw HR extracts into typed tables.

Payroll entry files arrive continually, so they are ingested with Structured
Streaming's file source and Parquet file sink: the source checkpoint remembers
which files were read and the sink's commit log makes every file count exactly
once, across reruns and restarts. Rows that cannot be used go to a quarantine
table with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from staffline.functions.columns import empty_to_null, month_id
from staffline.sources.schemas import ASSIGNMENT_VERSIONS, PAYROLL_ENTRIES

PAYROLL_COLUMNS = [f.name for f in PAYROLL_ENTRIES.fields]
# Stored version history: identity, validity and the fields the reports key on
# first, then every other source column in source order.
ASSIGNMENT_LEADING_COLUMNS = [
    "assignment_id", "effective_start_date", "effective_end_date", "login", "person_id", "party_id",
    "assignment_status_type_id", "main_asg_flag", "business_group_id", "legal_entity_id", "people_group_id",
    "irc_flag",
]
ASSIGNMENT_COLUMNS = ASSIGNMENT_LEADING_COLUMNS + [
    f.name for f in ASSIGNMENT_VERSIONS.fields if f.name not in ASSIGNMENT_LEADING_COLUMNS]


def blank_text_to_null(df: DataFrame, schema: StructType) -> DataFrame:
    """Maps '' to NULL in every text column; nothing else changes."""
    return df.select(*[
        empty_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields
    ])


def payroll_rejection_reason(df: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("assignment_id").isNull(), F.lit("missing assignment_id"))
        .when(F.col("payment_day_dt").isNull(), F.lit("missing payment_day_dt"))
        .when(F.col("amount").isNull(), F.lit("missing amount"))
    )
    return df.withColumn("reason", reason)


def ingest_payroll_entries(spark: SparkSession, source: str, target: str, file_glob: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Ingests new payroll files under ``source`` into ``target``; returns all stored rows.

    ``target`` holds ``entries`` (partitioned by payment month), ``quarantine``
    and the two streaming checkpoints. Files already ingested are skipped.
    """
    reader = spark.readStream.schema(PAYROLL_ENTRIES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = payroll_rejection_reason(blank_text_to_null(reader.parquet(source), PAYROLL_ENTRIES))
    good = raw.where(F.col("reason").isNull()).select(
        *PAYROLL_COLUMNS, month_id(F.col("payment_day_dt")).alias("pay_month"))
    bad = raw.where(F.col("reason").isNotNull())
    q1 = (good.writeStream.format("parquet").partitionBy("pay_month")
          .option("checkpointLocation", f"{target}/_checkpoints/entries")
          .trigger(availableNow=True).start(f"{target}/entries"))
    q2 = (bad.writeStream.format("parquet")
          .option("checkpointLocation", f"{target}/_checkpoints/quarantine")
          .trigger(availableNow=True).start(f"{target}/quarantine"))
    q1.awaitTermination()
    q2.awaitTermination()
    return stored_payroll_entries(spark, target)


def stored_payroll_entries(spark: SparkSession, target: str) -> DataFrame:
    # The payment month comes back from the partition folders.
    return spark.read.schema(PAYROLL_ENTRIES).parquet(f"{target}/entries").select(*PAYROLL_COLUMNS)


def payroll_quarantine(spark: SparkSession, target: str) -> DataFrame:
    # A new field list: the shared table schema must not change.
    schema = StructType([*PAYROLL_ENTRIES.fields, StructField("reason", StringType())])
    return spark.read.schema(schema).parquet(f"{target}/quarantine")


def prepare_assignment_versions(source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stored, quarantine): exact repeats once; missing or inverted validity set aside."""
    rows = source.select(*ASSIGNMENT_COLUMNS).distinct()
    start, end = F.col("effective_start_date"), F.col("effective_end_date")
    reason = (
        F.when(start.isNull(), F.lit("missing effective_start_date"))
        .when(end.isNull(), F.lit("missing effective_end_date"))
        .when(start > end, F.lit("start after end"))
    )
    flagged = rows.withColumn("reason", reason)
    return flagged.where(F.col("reason").isNull()).drop("reason"), flagged.where(F.col("reason").isNotNull())


def ingest_assignment_versions(spark: SparkSession, source: DataFrame, target: str) -> DataFrame:
    """Stores the typed version history under ``target``, replacing the previous load.

    The history and its quarantine are catalog tables over ``target``; Spark's
    table overwrite swaps in the new load. Returns the stored rows.
    """
    import hashlib

    tag = hashlib.sha1(target.encode()).hexdigest()[:10]
    stored, quarantine = prepare_assignment_versions(source)
    types = {f.name: f.dataType.simpleString() for f in ASSIGNMENT_VERSIONS.fields}
    cols = ", ".join(f"`{c}` {types[c]}" for c in ASSIGNMENT_COLUMNS)
    history, rejected = f"staffline_assignment_versions_{tag}", f"staffline_assignment_quarantine_{tag}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {history} ({cols}) USING parquet LOCATION '{target}/history'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {rejected} ({cols}, `reason` string) USING parquet "
              f"LOCATION '{target}/quarantine'")
    stored.write.insertInto(history, overwrite=True)
    quarantine.write.insertInto(rejected, overwrite=True)
    return spark.table(history)
