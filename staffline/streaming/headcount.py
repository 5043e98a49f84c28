"""Headcount movement maintained while snapshot rows arrive as a stream.

Rows of a month can arrive months late. Every micro-batch adds its rows to the
raw rows of the months it touched - once only, even when it is replayed -
reloads the stored snapshot of those months, and recomputes their movement and
that of their successors, which depends on them. When the stream has been read completely the
movement table equals the batch movement over every month present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.plans.headcount import Movement, previous_period
from staffline.plans.refresh import HeadcountStore, _ddl
from staffline.sources.schemas import HEADCOUNT_ROWS, SNAPSHOT_COLUMNS
from staffline.streaming.editions import Editions


def stream_headcount_movement(spark: SparkSession, source: str, root: str, ledger_periods: DataFrame,
                              position_statuses: DataFrame, file_glob: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    store = HeadcountStore(spark, f"{root}/store")
    raw = Editions(spark, f"{root}/raw_editions", _ddl(HEADCOUNT_ROWS), "period_name")
    calendar = previous_period(ledger_periods).select("period_name", "prev_period_name")

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = sorted(p for p in raw.add(batch, batch_id) if p is not None)
        if not touched:
            return
        rows = raw.rows(touched).select(*SNAPSHOT_COLUMNS)
        store.load_snapshot(rows, touched)
        successors = {r.period_name for r in calendar.where(F.col("prev_period_name").isin(touched))
                      .select("period_name").collect()}
        loaded = store.loaded_periods()
        wanted_names = sorted(set(touched) | successors)
        wanted = spark.createDataFrame([(p,) for p in wanted_names], "period_name string") \
            .join(loaded, "period_name", "left_semi")
        recompute = sorted(r.period_name for r in wanted.collect())
        if recompute:
            before = [r.prev_period_name for r in calendar.where(F.col("period_name").isin(recompute)).collect()]
            needed = sorted(set(recompute) | {p for p in before if p})
            m = Movement(store.stored_rows(needed), ledger_periods, position_statuses, loaded, wanted)
            store.write_movement(m.movement(by_month=True), recompute, written=m.periods_with_rows())

    reader = spark.readStream.schema(HEADCOUNT_ROWS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    q = (reader.parquet(source).writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{root}/editions_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return store.movement_rows()
