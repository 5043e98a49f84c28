"""Short fingerprints of documents whose likeness estimates that of their texts.

One-permutation MinHash: each shingle is hashed once, the hash's leading bits name a
bin, and each bin keeps its smallest hash. An empty bin takes over the value of another:
it tries bins in an order given by hashes until one is filled, independently of
the other empty bins. Only the low bits of each value are stored; likeness is
corrected for those that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BINS, BITS, SHINGLE = 128, 8, 5

#: Bins that an empty bin tries one by one; after that it ranks all filled ones.
TRIES = 6

#: Documents that one sorted block holds, about.
BLOCK_ROWS = 2000


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - (BINS - 1).bit_length()).cast("int")


def with_fingerprint(rows: DataFrame, text: str, name: str, shingle: int = SHINGLE) -> DataFrame:
    """Add the values of all bins, an array of ``BINS`` numbers below 2**BITS; empty for a text without words.

    A text with fewer words than a shingle is one shingle.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    rows = rows.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    many = F.transform(F.slice("_words", F.lit(1), F.greatest(F.size("_words") - shingle + 1, F.lit(0))), lambda w, i: F.xxhash64(w, *(F.get("_words", i + k) for k in range(1, shingle))))
    whole = F.array(F.xxhash64(F.array_join(F.col("_words").cast("array<string>"), " ")))
    rows = rows.withColumn("_sorted", F.sort_array(F.when(F.size("_words") >= shingle, many).when(F.size("_words") > 0, whole).otherwise(F.array().cast("array<bigint>")))).drop("_words")
    rows = rows.withColumn("_least", F.filter("_sorted", lambda x, i: (i == 0) | (_bin(x) != _bin(F.get("_sorted", i - 1))))).drop("_sorted")
    rows = rows.withColumn("_bins", F.transform("_least", _bin))

    def place(i: Column) -> Column:
        tries = [i, *(F.pmod(F.xxhash64(i, F.lit(k)), F.lit(BINS)).cast("int") for k in range(TRIES))]
        ranked = F.array_min(F.transform("_bins", lambda b, at: F.struct(F.xxhash64(b, i), (at + 1).cast("bigint"))))["col2"]
        return F.coalesce(*(F.nullif(F.array_position("_bins", t), F.lit(0)) for t in tries), ranked)

    every = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.get("_least", place(i).cast("int") - 1).bitwiseAND(F.lit((1 << BITS) - 1)).cast("smallint"))
    return rows.withColumn(name, F.when(F.size("_bins") > 0, every).otherwise(F.array().cast("array<smallint>"))).drop("_least", "_bins")


def packed(values: Column) -> Column:
    """Hexadecimal text of the low-order bits of all bins."""
    return F.lower(F.array_join(F.transform(values, lambda v: F.substring(F.hex(v.cast("int") + (1 << BITS)), 2, BITS // 4)), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingles; 1 for two texts without words, 0 if one has some."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(BINS)
    chance = 2.0**-BITS
    corrected = F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(corrected)


def in_blocks(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add block and follows: runs of neighbouring ``doc_id``, each with a copy of the next block's first rows (follows).

    The last block is followed by the first. Bounds are ids that occur, so the first
    row of a block is known by its id; a look-up in two steps keeps their number cheap.
    """
    count, least = rows.agg(F.count("*"), F.min("doc_id")).first()
    if not count:
        return rows.withColumns({"block": F.lit(0), "follows": F.lit(False)})
    blocks = max(1, count // block_rows)
    inner = [i / blocks for i in range(1, blocks)]
    found = rows.agg(F.percentile_approx("doc_id", inner, max(10_000, 10 * blocks))).first()[0] if inner else []
    bounds = sorted({least, *found})
    step = max(1, round(len(bounds) ** 0.5))
    groups = F.array(*(F.array(*map(F.lit, bounds[i : i + step])) for i in range(0, len(bounds), step)))
    group = F.size(F.filter(groups, lambda g: g[0] <= F.col("doc_id"))) - 1
    rows = rows.withColumn("_group", group)
    inside = F.filter(F.get(groups, F.col("_group")), lambda b: b <= F.col("doc_id"))
    rows = rows.withColumn("_at", F.size(inside)).withColumn("_first", F.element_at(inside, -1) == F.col("doc_id"))
    own = F.col("_group") * step + F.col("_at") - 1
    before = F.when(own == 0, len(bounds) - 1).otherwise(own - 1)
    places = F.when(F.col("_first"), F.array(F.struct(own.alias("block"), F.lit(False).alias("follows")), F.struct(before.alias("block"), F.lit(True).alias("follows")))).otherwise(F.array(F.struct(own.alias("block"), F.lit(False).alias("follows"))))
    return rows.withColumn("_place", F.explode(places)).withColumns({"block": F.col("_place.block"), "follows": F.col("_place.follows")}).drop("_group", "_at", "_first", "_place")


def fingerprint_edits(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Fingerprints of each text, and of the text with its last quarter taken from the next document's start.

    ``docs`` needs doc_id and text; other columns are ignored. The next document is
    that with the next doc_id (null first, equal ids by text), after the last the
    first. A null text counts as empty. Returns a row for each input row: doc_id,
    n_chars, edited (the edited text), fingerprint, edited_fingerprint, and the likeness
    of the text's fingerprint to the edited text's (near_edited) and the next document's
    (near_next).
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = "partition by block order by follows, doc_id, text"
    rows = with_fingerprint(in_blocks(rows), "text", "own", shingle)
    rows = rows.withColumns({"next": F.expr(f"lead(text) over ({order})"), "next_own": F.expr(f"lead(own) over ({order})")}).where("not follows")
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    rows = rows.withColumn("edited", F.expr("concat(left(text, int(n_chars - n_chars div 4)), left(next, int(n_chars div 4)))")).drop("text", "next")
    rows = with_fingerprint(rows, "edited", "changed", shingle)
    return rows.select(F.expr(f"nullif(doc_id, {-(1 << 63) + 1} - 1)").alias("doc_id"), "n_chars", "edited", packed(F.col("own")).alias("fingerprint"), packed(F.col("changed")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next_own")).alias("near_next"))


def edit_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """How alike each document's fingerprint is to that of an edited copy, and to its successor's."""
    found = fingerprint_edits(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")
