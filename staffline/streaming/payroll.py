"""Payroll totals maintained while payroll entries arrive as a stream.

Entries can be recorded months after their payment day, so no watermark may
drop them. Instead of an ever-growing state store, each payment month keeps its
aggregates in :class:`~staffline.streaming.editions.Editions`: a micro-batch adds
to the months it touches, and replaying it after a failure changes nothing. The
totals are current after every batch, and a restart from the checkpoint neither
loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.columns import month_id
from staffline.session import dealt
from staffline.sources.schemas import PAYROLL_ENTRIES
from staffline.streaming.editions import Editions, replace_partitions

MONEY38 = "decimal(38,2)"
TOTAL_KEYS = ["pay_month", "element_group_name", "currency_id"]


def _run(stream: DataFrame, root: str, handler) -> None:
    q = (stream.writeStream.foreachBatch(handler)
         .option("checkpointLocation", f"{root}/editions_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def payroll_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PAYROLL_ENTRIES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source).withColumn("pay_month", month_id(F.col("payment_day_dt")))


def stream_payroll_monthly_totals(spark: SparkSession, source: str, root: str, file_glob: str | None = None,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Monthly totals per element group and currency, kept current per micro-batch under ``root``/totals."""
    keys = "element_group_name string, currency_id string, assignment_id bigint, pay_month bigint"
    paid = Editions(spark, f"{root}/assignment_editions", f"{keys}, entries bigint, amount {MONEY38}", "pay_month")
    totals = f"{root}/totals"

    def per_assignment(rows: DataFrame) -> DataFrame:
        return dealt(rows, "pay_month", "assignment_id").groupBy(*TOTAL_KEYS, "assignment_id").agg(
            F.sum("entries").alias("entries"), F.sum("amount").cast(MONEY38).alias("amount"))

    def month_totals(months: list | None = None) -> DataFrame:
        return paid.rows(months).groupBy(*TOTAL_KEYS).agg(
            F.sum("entries").alias("entries"), F.count(F.lit(1)).alias("assignments"),
            F.sum("amount").cast(MONEY38).alias("amount"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        months = paid.add(per_assignment(batch.withColumn("entries", F.lit(1))), batch_id, per_assignment)
        if months:
            replace_partitions(month_totals(months), totals, "pay_month")

    month_totals([]).write.mode("ignore").partitionBy("pay_month").parquet(totals)
    _run(payroll_stream(spark, source, file_glob, files_per_batch), root, handle)
    return spark.read.schema(month_totals([]).schema).parquet(totals).select(*TOTAL_KEYS, "entries", "assignments", "amount")


def stream_late_payroll_monitor(spark: SparkSession, source: str, root: str, grace_days: int = 30,
                                file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per payment month: entries, and entries and money recorded after the grace period."""
    counts = f"pay_month bigint, entries bigint, late_entries bigint, late_amount {MONEY38}"
    months = Editions(spark, f"{root}/month_editions", counts, "pay_month")

    def add_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy("pay_month").agg(
            F.sum("entries").alias("entries"), F.sum("late_entries").alias("late_entries"),
            F.sum("late_amount").cast(MONEY38).alias("late_amount"))

    _run(payroll_stream(spark, source, file_glob, files_per_batch), root,
         lambda batch, batch_id: months.add(payroll_late_monitor_batch(batch, grace_days), batch_id, add_up))
    return months.rows()


def payroll_late_monitor_batch(payroll_entries: DataFrame, grace_days: int = 30) -> DataFrame:
    """The same monitor computed over a whole table at once."""
    deadline = F.date_add(F.last_day("payment_day_dt"), grace_days + 1).cast("timestamp_ntz")
    late = F.col("entry_ts") > deadline
    return payroll_entries.groupBy(month_id(F.col("payment_day_dt")).alias("pay_month")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(late, 1)).alias("late_entries"),
        F.coalesce(F.sum(F.when(late, F.col("amount"))), F.lit(0)).cast(MONEY38).alias("late_amount"),
    )
