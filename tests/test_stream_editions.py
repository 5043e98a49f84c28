"""Stream tables stay small, and count each batch once."""

from __future__ import annotations

import os

from compare import rows_of_spark
from pyspark.sql import functions as F

from staffline.streaming.editions import Editions


def amounts(spark, *rows):
    return spark.createDataFrame(rows, "month string, amount long")


def sums(rows):
    return rows.groupBy("month").agg(F.sum("amount").alias("amount"))


def test_a_replayed_batch_counts_once(spark, scratch):
    table = Editions(spark, f"{scratch}/t", "month string, amount bigint", "month")
    assert table.rows().count() == 0
    for batch_id in range(5):
        for _ in range(1 + (batch_id in (0, 3))):  # batches 0 and 3 run twice
            table.add(amounts(spark, ("a", 1), ("a", 10), (None, 2)), batch_id, sums)
    table.add(amounts(spark, ("b", 7)), 5, sums)
    assert table.add(amounts(spark), 6, sums) == []
    assert {tuple(r) for r in table.rows().collect()} == {("a", 55), (None, 10), ("b", 7)}
    assert [tuple(r) for r in table.rows([None]).collect()] == [(None, 10)]
    editions = [d for _, folders, _ in os.walk(f"{scratch}/t") for d in folders if d.startswith("edition=")]
    assert len(editions) == 5  # two for each month with many batches


def test_a_batch_that_stopped_half_way_is_repeated_whole(spark, scratch):
    table = Editions(spark, f"{scratch}/t", "month string, amount bigint", "month")
    table.add(amounts(spark, ("a", 1), ("b", 1)), 0)
    table.add(amounts(spark, ("a", 2)), 1)  # the part of batch 1 that was written before it stopped
    table.add(amounts(spark, ("a", 2), ("b", 2)), 1)
    table.add(amounts(spark, ("a", 3)), 2)
    assert rows_of_spark(table.rows()) == rows_of_spark(amounts(spark, ("a", 1), ("b", 1), ("a", 2), ("b", 2), ("a", 3)))
