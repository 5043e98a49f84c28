"""Questions that documents put to the whole corpus, without moving all they hold.

Documents are dealt into shards of a few MB by a hash of their id. Each shard
sends the distinct 64-bit keys that it holds, cut into buckets by the keys'
leading bits; each bucket sees one key's entries from all shards. A key takes
one entry a shard however often it occurs, so a very common key stays small.
The plan uses the same dealt documents in every step, so Spark shuffles the
texts once. Nothing is kept outside Spark's own shuffles: a lost executor costs
a recomputation only.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute  # makes pa.compute available in tasks
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_BYTES = 8 << 20

MESSAGE = "bucket int, shard int, keys binary, extra binary"


def shard_count(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> int:
    total = docs.agg(F.sum(F.octet_length("text").cast("long") + 16)).first()[0] or 0
    return max(1, math.ceil(total / shard_bytes))


def deal(docs: DataFrame, shards: int, carry: Sequence[str] = ()) -> DataFrame:
    """doc_id, text and shard, and the columns in ``carry`` as one; rows of one id share a shard."""
    carried = [F.struct(*carry).alias("carried")] if carry else []
    return docs.select(*carried, F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(shards)).cast("int").alias("shard"))


def written(rows: DataFrame) -> DataFrame:
    """The rows from files below spark.checkpoint.dir, whose size tells Spark whether a join may broadcast them."""
    spark = rows.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    rows.write.parquet(path := f"{folder}/rows-{uuid.uuid4().hex}")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that end inside the block leave no shuffle files behind; for results that are stored as a whole."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def in_order(table: pa.Table) -> pa.Table:
    """By id (null first), then text: the same order whenever a task runs again."""
    keys = [("doc_id", "ascending"), ("text", "ascending")]
    return table.take(pa.compute.sort_indices(table, sort_keys=keys, null_placement="at_start"))


def ids_of(table: pa.Table) -> np.ndarray:
    """Document ids; a null id comes before all others."""
    return table["doc_id"].combine_chunks().fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)


def shard_of(table: pa.Table) -> int:
    return table["shard"][0].as_py()


def messages(keys: np.ndarray, extra: np.ndarray | None, shard: int, buckets: int) -> pa.Table:
    """Sorted keys, cut into buckets by their leading bits, with as many fixed-size extras."""
    found, cuts = cut(bucket_of(keys, buckets))
    return pa.table(
        {
            "bucket": pa.array(found, pa.int32()),
            "shard": pa.array([shard] * len(found), pa.int32()),
            "keys": pa.array([keys[a:b].tobytes() for a, b in cuts], pa.binary()),
            "extra": pa.array([None if extra is None else extra[a:b].tobytes() for a, b in cuts], pa.binary()),
        }
    )


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each key, by its leading 32 bits; larger keys have no smaller bucket."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def cut(bucket: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Of sorted bucket numbers those that occur, and from where to where.

    Buckets without keys cost nothing, so that a shard's work and messages are bounded
    by its keys, however many buckets a large corpus has.
    """
    begin = np.flatnonzero(np.append(True, np.diff(bucket) > 0)[: len(bucket)])
    return bucket[begin], list(zip(begin.tolist(), np.append(begin[1:], len(bucket)).tolist(), strict=True)) if len(begin) else []


def unpack(table: pa.Table, name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All rows' values of a packed column, and how many each row has."""
    parts = [np.frombuffer(x or b"", kind) for x in table[name].to_pylist()]
    return np.concatenate(parts) if parts else np.zeros(0, kind), np.array([len(x) for x in parts], np.int64)


def by_shard(dealt: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    return dealt.groupBy("shard").applyInArrow(lambda t: work(in_order(t)), schema)


def by_bucket(sent: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    return sent.groupBy("bucket").applyInArrow(lambda t: work(t.sort_by([("shard", "ascending")])), schema)


def with_answers(dealt: DataFrame, answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``answers`` has a column shard; a shard without answers gets an empty table."""
    return dealt.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(lambda d, a: work(in_order(d), a), schema)


def batches(work: Callable[[pa.RecordBatch], pa.RecordBatch | pa.Table], most: int = 32 << 20) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow: applies ``work`` to runs of rows of about ``most`` bytes."""

    def each(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            rows = max(1, int(batch.num_rows * most / max(most, batch.nbytes)))
            for at in range(0, batch.num_rows, rows):
                out = work(batch.slice(at, rows))
                yield from out.to_batches() if isinstance(out, pa.Table) else [out]

    return each
