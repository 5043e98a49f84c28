"""What each quality filter removes, alone and after others, in every order of the filters.

A set of filters is a coalition, and its value the number of documents that it removes.
All that an order of filters does at a step is a difference of two coalitions' values,
so one count of documents by the filters that they fail answers for every order. A
filter's fair share of the removals is its Shapley value: by the potential of Hart and
Mas-Colell, the potential of all filters less that of all others. The potential of a
coalition follows from those with one member less:

    potential(S) = (value(S) + sum of potential(S without i) over i in S) / size of S
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate, permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import shards as S

FILTERS = "ABCDE"

LEAST_WORDS = 200

#: Filters whose orders are listed at most; each one more multiplies the rows by its number.
MOST_FILTERS = 6


def _no_id() -> Column:
    return F.lit(-(1 << 63))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document the filters that it fails, as bits of ``fails`` in the order of ``FILTERS``.

    A: under 200 words. B: fewer than half of its words are distinct. C: more than 3 in
    100 characters are capitals A-Z. D: holds one of ``#$%&*|``. E: an equal text has a
    smaller id, in whatever part; a null id is the smallest.

    ``docs`` needs doc_id, text and lang, ``labels`` doc_id, quality and toxic; other
    columns are ignored. A null text is empty, a null lang the part ``''``. Rows with one
    id and text are no copies of each other. Returns a row for each input row: part,
    fails, good and toxic; a document is good or toxic if any of its labels says so.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), _no_id()).alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    docs = docs.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    count, length = F.size("words"), F.length("text")
    capitals = length - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    tests = [count < LEAST_WORDS, 100 * F.size(F.array_distinct("words")) < 50 * count, 100 * capitals.cast("long") > 3 * length, F.col("text").rlike(r"[#$%&*|]")]
    bits = sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)), F.lit(0))
    seen = S.written(docs.select("doc_id", "part", bits.alias("bits"), F.unhex(F.sha2("text", 256)).alias("content")))
    # Joined by content and id: copies of one text, however many, have keys of their own.
    first = seen.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.lit(0).alias("copy"))
    marks = labels.groupBy(F.coalesce(F.col("doc_id").cast("long"), _no_id()).alias("doc_id")).agg(*(F.max((F.col(c) == 1).cast("long")).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))))
    found = seen.join(first, ["content", "doc_id"], "left").join(marks.where(F.col("doc_id") != _no_id()), "doc_id", "left")
    copy = F.coalesce("copy", F.lit(1 << len(tests)))
    return found.select("part", (F.col("bits") + copy).alias("fails"), F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))


def coalition_values(counts: Column, measure: str, filters: int) -> Column:
    """How much of ``measure`` each coalition removes; coalitions are numbers whose bits are their members."""
    both = lambda count, coalition: count["fails"].bitwiseAND(coalition) != 0
    total = lambda coalition: F.aggregate(counts, F.lit(0).cast("long"), lambda sum_, count: sum_ + F.when(both(count, coalition), count[measure]).otherwise(0))
    return F.transform(F.sequence(F.lit(0), F.lit((1 << filters) - 1)), total)


def potentials(values: Column, filters: int) -> Column:
    """The potential of each coalition times ``potential_scale``, which makes them whole numbers."""
    scale = potential_scale(filters)

    def next_potential(known: Column, coalition: Column) -> Column:
        without = [F.when(coalition.bitwiseAND(F.lit(1 << i)) != 0, F.get(known, coalition - (1 << i))).otherwise(0) for i in range(filters)]
        total = F.get(values, coalition) * scale + sum(without[1:], without[0])
        return F.concat(known, F.array(F.call_function("div", total, F.bit_count(coalition).cast("long"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << filters) - 1)), F.array(F.lit(0).cast("long")), next_potential)


def potential_scale(filters: int) -> int:
    return math.lcm(*range(1, filters + 1))


def audit_orders(failed: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """What every filter does at every step of every order, for each part.

    ``failed`` has a row for each document: part, fails (bit i: it fails ``filters[i]``),
    good and toxic (0 or 1). Returns part, filter_order, step and filter, then counts of
    documents: kept after the step, removed by it, redundant (failing the filter but gone
    before), unique_fails (failing no other filter), good_lost and toxic_lost (removed by
    it), and shapley: the filter's removals summed over all orders. A part without
    documents has no rows.
    """
    n = len(filters)
    if not 0 < n <= MOST_FILTERS:
        raise ValueError(f"from 1 to {MOST_FILTERS} filters can be ordered")
    every = (1 << n) - 1
    counts = failed.groupBy("part", "fails").agg(F.count("*").alias("removed"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    # At most one entry for each of the 2**n sets of failed filters.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "removed", "good", "toxic")).alias("counts"), F.sum("removed").alias("documents"))
    parts = parts.select("part", "documents", *(coalition_values(F.col("counts"), m, n).alias(m) for m in ("removed", "good", "toxic")))
    parts = parts.withColumn("potential", potentials(F.col("removed"), n))
    orders = F.array(*(F.struct(F.lit("".join(order)).alias("names"), F.array(*map(F.lit, accumulate((1 << filters.index(f) for f in order), initial=0))).alias("reached")) for order in permutations(filters)))
    rows = parts.withColumn("order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
    rows = rows.withColumns({"before": F.col("order.reached")[F.col("step") - 1], "after": F.col("order.reached")[F.col("step")]})
    own = F.col("after") - F.col("before")
    gain = lambda measure: F.get(measure, F.col("after")) - F.get(measure, F.col("before"))
    last = lambda measure: F.get(measure, F.lit(every)) - F.get(measure, every - own)
    return rows.select(
        "part",
        F.col("order.names").alias("filter_order"),
        "step",
        F.get(F.array(*map(F.lit, filters)), F.log2(own).cast("int")).alias("filter"),
        (F.col("documents") - F.get("removed", F.col("after"))).alias("kept"),
        gain("removed").alias("removed"),
        (F.get("removed", own) - gain("removed")).alias("redundant"),
        last("removed").alias("unique_fails"),
        gain("good").alias("good_lost"),
        gain("toxic").alias("toxic_lost"),
        (last("potential") * (math.factorial(n) // potential_scale(n))).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How five quality filters overlap in each language, whatever the order in which they run."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_orders(failed_filters(docs, labels))
