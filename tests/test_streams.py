"""Streams read in several batches, with a restart, equal the batch results."""

from __future__ import annotations

import os

from compare import rows_of_spark
from pyspark.sql import functions as F

from staffline.plans import headcount as hc
from staffline.plans import insights
from staffline.sources import ingest
from staffline.sources.tables import hr_tables
from staffline.streaming import headcount as hc_stream
from staffline.streaming import payroll as pay_stream


def split_files(df, order_col, folder, parts):
    """Writes ``df`` as ``parts`` files in ``order_col`` order (one folder per part)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i:02d}")


def test_payroll_stream_restart(spark, data_root, scratch):
    t = hr_tables(spark, os.path.join(data_root, "sf0.001"))
    src = f"{scratch}/in"
    split_files(t.payroll_entries, "entry_ts", f"{scratch}/staged", 4)
    # The first two files arrive, the stream runs and stops; then the rest arrive.
    import shutil

    os.makedirs(src)
    for i in (1, 2):
        shutil.copytree(f"{scratch}/staged/part{i:02d}", f"{src}/part{i:02d}")
    pay_stream.stream_payroll_monthly_totals(spark, f"{src}/*", f"{scratch}/out", files_per_batch=1)
    for i in (3, 4):
        shutil.copytree(f"{scratch}/staged/part{i:02d}", f"{src}/part{i:02d}")
    got = pay_stream.stream_payroll_monthly_totals(spark, f"{src}/*", f"{scratch}/out", files_per_batch=1)
    assert rows_of_spark(got) == rows_of_spark(insights.payroll_monthly_totals(t.payroll_entries))
    late = pay_stream.stream_late_payroll_monitor(spark, f"{src}/*", f"{scratch}/late", files_per_batch=2)
    assert rows_of_spark(late) == rows_of_spark(pay_stream.payroll_late_monitor_batch(t.payroll_entries))


def test_payroll_ingest_is_exactly_once(spark, odd_dir, scratch):
    t = hr_tables(spark, odd_dir)
    split_files(t.payroll_entries, "entry_ts", f"{scratch}/in", 3)
    first = ingest.ingest_payroll_entries(spark, f"{scratch}/in/*", f"{scratch}/store", files_per_batch=1).count()
    again = ingest.ingest_payroll_entries(spark, f"{scratch}/in/*", f"{scratch}/store").count()
    good = t.payroll_entries.where("assignment_id IS NOT NULL AND payment_day_dt IS NOT NULL AND amount IS NOT NULL")
    assert first == again == good.count()
    assert ingest.payroll_quarantine(spark, f"{scratch}/store").count() == t.payroll_entries.count() - good.count()


def test_headcount_stream_with_late_rows(spark, data_root, scratch):
    t = hr_tables(spark, os.path.join(data_root, "sf0.001"))
    source = t.headcount_rows
    split_files(source, "insert_date", f"{scratch}/in", 5)
    got = hc_stream.stream_headcount_movement(spark, f"{scratch}/in/*", f"{scratch}/out", t.ledger_periods,
                                              t.position_statuses, files_per_batch=1)
    stored, _ = hc.prepare_snapshot(source)
    want = hc.Movement(stored, t.ledger_periods, t.position_statuses, hc.loaded_periods_of(source)).movement()
    assert rows_of_spark(got) == rows_of_spark(want)
