"""Tables that a stream keeps current, each key's rows in two editions.

A micro-batch joins its rows to the latest edition of every key it touches, and
writes the result over the older one. So the latest edition holds all batches so
far, the table never has more than two partitions a key, and no batch reads what
earlier ones wrote one by one. A batch that is replayed after a failure finds the
edition before it untouched, and replaces only its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.sources.sinks import unsorted_partition_writes


def among(column: Column, values: list) -> Column:
    """Whether the column has one of the values, NULL included."""
    known = column.isin([v for v in values if v is not None])
    return F.coalesce(known, F.lit(False)) | column.isNull() if None in values else known


def replace_partitions(rows: DataFrame, path: str, *columns: str, scanned: bool = False) -> None:
    """Replaces the partitions that ``rows`` has rows for; others stay untouched.

    Rows that are ``scanned``, not shuffled before, are written from the scan's tasks.
    """
    if scanned:
        with unsorted_partition_writes(rows.sparkSession):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)
        return
    rows.hint("rebalance", columns[0]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*columns).parquet(path)


class Editions:
    """Rows by ``key``, a column with few values, such as a month, under the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, ddl: str, key: str):
        self.spark, self.path, self.key = spark, path, key
        empty = spark.createDataFrame([], f"{ddl}, batch_id bigint, edition int")
        self.schema, self.columns = empty.schema, empty.drop("batch_id", "edition").columns
        empty.write.mode("ignore").partitionBy(key, "edition").parquet(path)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _latest(self, stored: DataFrame) -> dict[int, list]:
        """The keys whose latest edition is number 0, and those whose is number 1."""
        found = stored.groupBy(self.key).agg(F.max_by("edition", "batch_id").alias("edition")).collect()
        return {n: [r[self.key] for r in found if r.edition == n] for n in (0, 1)}

    def _select(self, stored: DataFrame, latest: dict[int, list]) -> DataFrame:
        # Conditions on partition columns only, so other editions' files aren't opened.
        chosen = [(F.col("edition") == n) & among(F.col(self.key), keys) for n, keys in latest.items()]
        return stored.where(chosen[0] | chosen[1]).select(self.columns)

    def rows(self, keys: list | None = None) -> DataFrame:
        """The latest edition of the given keys, by default of all."""
        stored = self._stored() if keys is None else self._stored().where(among(F.col(self.key), keys))
        return self._select(stored, self._latest(stored))

    def add(self, batch: DataFrame, batch_id: int,
            combine: Callable[[DataFrame], DataFrame] | None = None) -> list:
        """Adds a micro-batch and returns the keys it has; ``combine`` condenses old and new rows together."""
        keys = [r[0] for r in batch.select(self.key).distinct().collect()]
        if keys:
            before = self._stored().where(among(F.col(self.key), keys) & (F.col("batch_id") < batch_id))
            latest = self._latest(before)
            merged = self._select(before, latest).unionByName(batch.select(self.columns))
            merged = combine(merged) if combine else merged
            edition = F.when(among(F.col(self.key), latest[0]), 1).otherwise(0)
            replace_partitions(merged.withColumns({"batch_id": F.lit(batch_id).cast("long"), "edition": edition}),
                               self.path, self.key, "edition", scanned=combine is None)
        return keys
