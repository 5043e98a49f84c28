"""Writing into period- or batch-partitioned catalog tables."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.session import new_run_dir

_MODE = "spark.sql.sources.partitionOverwriteMode"
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

#: The column by which :func:`stored_in_slots` buckets rows.
SLOT = "_slot"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str):
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, an overwriting insert replaces only the partitions it writes.

    ``insertInto`` takes the mode from the session, not from writer options, so
    the session setting is switched for the block and restored afterwards.
    """
    return _setting(spark, _MODE, "dynamic")


def unsorted_partition_writes(spark: SparkSession, partitions: int = 150):
    """Within the block, a task keeps a file open for each of up to ``partitions`` partitions.

    So whole rows needn't be shuffled or sorted by partition before they are written.
    For rows as they come from a scan, whose tasks are few; many small tasks would
    each leave a small file a partition.
    """
    return _setting(spark, _WRITERS, str(partitions))


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replaces the partitions of ``table`` that ``df`` has rows for; others stay untouched."""
    with dynamic_partition_overwrite(df.sparkSession):
        df.write.insertInto(table, overwrite=True)


def stored_in_slots(rows: DataFrame, name: str, column: str) -> tuple[DataFrame, int]:
    """The rows, stored under the shared folder in buckets by a new column ``SLOT``, and how many buckets.

    Rows of one task that are equal in ``column`` share a slot, so they are written as they
    come, neither shuffled nor sorted. Facts about them that carry the slot can be joined by it
    and a key: dealt by slot into as many partitions, only the facts are shuffled.
    """
    spark = rows.sparkSession
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slot = F.pmod(F.xxhash64(F.spark_partition_id(), column), F.lit(slots)).cast("int")
    table = f"staffline_{name}_{uuid.uuid4().hex}"
    with unsorted_partition_writes(spark):
        rows.withColumn(SLOT, slot).write.format("parquet").bucketBy(slots, SLOT) \
            .option("path", new_run_dir(spark, name)).saveAsTable(table)
    stored = spark.table(table)
    # The files stay, and so does what Spark knows of their buckets; only the name goes.
    spark.sql(f"DROP TABLE {table}")
    return stored, slots
