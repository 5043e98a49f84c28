"""Benchmark items that occur in documents, word for word or edited.

Each item's seeds are its word n-grams, common ones too: in a corpus with many copies
of an edited passage, the n-grams that the edits left whole are the common ones. Seeds
that a document shares with an item mark passages. Most are chance meetings, which an
upper bound of the score rules out; a Smith-Waterman alignment of words scores the others
against the item. Items come in blocks of bounded size, each of which is sent to all
tasks; so the corpus is never shuffled, and any number of items can be looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import shards as S
from staffline.llm.tokens import NOT_ALNUM, inside, mix, pieces, run_hashes, word_hashes

SEED_WORDS = 3

#: Least share of an item's own alignment score that counts as a copy.
LEAST_SCORE = 0.5

#: Items sent to the tasks at once, and the most bytes of their texts.
BLOCK_ITEMS, BLOCK_BYTES = 20_000, 16 << 20

#: Pairs of a seed's place and an item, or words of passages, that a task handles at once.
AT_ONCE = 1 << 19

MATCH, MISMATCH, GAP = 2, -1, -1

MATCHES = "doc_id bigint, item_id bigint, score double, first_word bigint, last_word bigint"


def _owned(words: np.ndarray, item: np.ndarray) -> np.ndarray:
    """A key for each word as a word of its item."""
    return mix(words + mix(item.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


class Items:
    """Words of a block of items, and their seeds in ascending order."""

    def __init__(self, ids: np.ndarray, words: np.ndarray, first: np.ndarray):
        self.ids, self.words, self.first = ids, words, first
        seeds, items, at = [], [], []
        for length in range(1, SEED_WORDS + 1):
            size = np.diff(first)
            start = np.flatnonzero(inside(first, length))
            item = np.searchsorted(first, start, "right") - 1
            mine = size[item] >= SEED_WORDS if length == SEED_WORDS else size[item] == length
            seeds.append(run_hashes(words, length)[start[mine]] + np.uint64(length))
            items.append(item[mine])
            at.append(start[mine] - first[item[mine]])
        self.lengths = sorted({min(SEED_WORDS, n) for n in np.diff(first).tolist() if n})
        seed, item, place = np.concatenate(seeds), np.concatenate(items), np.concatenate(at)
        order = np.argsort(seed, kind="stable")
        self.item, self.place = item[order].astype(np.int32), place[order].astype(np.int32)
        self.known, start = np.unique(seed[order], return_index=True)
        self.start = np.append(start, len(order))
        self.owned = np.unique(_owned(words, np.repeat(np.arange(len(ids)), np.diff(first))))

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where these texts have a seed, and its number among the distinct seeds."""
        known = self.known
        if not len(known):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        table = np.zeros(1 << 20, bool)
        table[(known >> np.uint64(44)).astype(np.int64)] = True
        places, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for length in self.lengths:
            hashes = run_hashes(words, length) + np.uint64(length)
            at = np.flatnonzero(table[(hashes >> np.uint64(44)).astype(np.int64)])
            at = at[inside(first, length)[at]] if len(at) else at
            near = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
            hit = known[near] == hashes[at]
            places.append(at[hit])
            found.append(near[hit])
        return np.concatenate(places), np.concatenate(found)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: its share of the item's own score, and the first and last aligned word of the passage."""
    n = len(passage)
    at = np.arange(n + 1)
    best, end = 0, 0
    row, start = np.zeros(n + 1, np.int64), at.copy()
    origin = 0
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        up = row[1:] + GAP
        new, begin = np.zeros(n + 1, np.int64), at.copy()
        use = diagonal >= up
        step = np.where(use, diagonal, up)
        begin[1:] = np.where(step > 0, np.where(use, start[:-1], start[1:]), at[1:])
        new[1:] = np.maximum(step, 0)
        # A gap in the item carries a score to the right and loses GAP a word.
        level = new - GAP * at
        top = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == top, at, 0))
        row, start = top + GAP * at, begin[source]
        if row.max() > best:
            end = int(row.argmax())
            best, origin = int(row[end]), int(start[end])
    return best / (MATCH * len(item)), origin, end - 1


def _passages(items: Items, words: np.ndarray, first: np.ndarray, least_score: float) -> Iterator[tuple[int, int, int, int]]:
    """Text, item, and range of words to align, overlapping ranges joined; none that could reach ``least_score`` is left out."""
    place, seed = items.find(words, first)
    order = np.argsort(place, kind="stable")
    place, seed = place[order], seed[order]
    pairs = np.append(0, np.cumsum(items.start[seed + 1] - items.start[seed]))
    cuts = np.searchsorted(place, first)
    for begin, end in pieces(pairs[cuts], AT_ONCE):
        mine = slice(cuts[begin], cuts[end])
        text, item, low, high = _ranges(items, place[mine], seed[mine], first)
        for a, b in pieces(np.append(0, np.cumsum(high - low)), AT_ONCE):
            most = score_bounds(items, words, item[a:b], low[a:b], high[a:b])
            for i in (a + np.flatnonzero(most >= least_score)).tolist():
                yield int(text[i]), int(item[i]), int(low[i]), int(high[i])


def _ranges(items: Items, place: np.ndarray, seed: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    count = items.start[seed + 1] - items.start[seed]
    at = np.arange(int(count.sum())) + np.repeat(items.start[seed] - np.cumsum(count) + count, count)
    place = np.repeat(place, count)
    item, text = items.item[at], np.searchsorted(first, place, "right") - 1
    begin = place - items.place[at]
    order = np.lexsort((begin, item, text))
    text, item, begin = text[order], item[order], begin[order]
    size = np.diff(items.first)[item]
    slack = size // 2 + SEED_WORDS
    low, high = np.maximum(begin - slack, first[text]), np.minimum(begin + size + slack, first[text + 1])
    apart = np.ones(len(low) + 1, bool)
    apart[1:-1] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (low[1:] > high[:-1])
    return text[apart[:-1]], item[apart[:-1]], low[apart[:-1]], high[apart[1:]]


def score_bounds(items: Items, words: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each range of words, a score that its alignment with the item can't exceed.

    Each aligned word of the passage earns MATCH at most if the item has it, and otherwise
    costs the cheaper of MISMATCH and GAP; so the best run of such values is the bound.
    """
    size = high - low
    start = np.cumsum(size) - size
    which = np.repeat(np.arange(len(size)), size)
    keys = _owned(words[np.arange(len(which)) + (low - start)[which]], item[which])
    has = items.owned[np.minimum(np.searchsorted(items.owned, keys), len(items.owned) - 1)] == keys
    value = np.where(has, MATCH, max(MISMATCH, GAP))
    # Each range lies so far below the one before that the running minimum begins anew.
    total = np.cumsum(value) - which * (2 * MATCH * len(which) + 1)
    run = total - np.minimum.accumulate(total - value)
    return np.maximum(np.maximum.reduceat(run, start), 0) / (MATCH * np.diff(items.first)[item])


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null").dropDuplicates()
    ids: list[int | None] = []
    texts: list[str] = []
    size = 0

    def made() -> Items:
        words, first = word_hashes(pa.chunked_array([pa.array(texts, pa.string())]), lower=True, separators=NOT_ALNUM)
        return Items(np.array([-(1 << 63) if i is None else i for i in ids], np.int64), words, first)

    for row in rows.toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if len(ids) >= BLOCK_ITEMS or size >= BLOCK_BYTES:
            yield made()
            ids, texts, size = [], [], 0
    if ids:
        yield made()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Documents that hold a copy of a benchmark item, edited or not.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Words are runs of letters and digits, A-Z lower-cased. Returns a row for
    each document and item whose best passage scores ``least_score`` or more: score (1
    for a full copy) and the passage's first and last word. Items and documents
    without words match nothing; repeated rows are matched each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = [_match_block(docs, items, least_score) for items in _blocks(benchmark) if len(items.known)]
    if not found:
        return docs.sparkSession.createDataFrame([], MATCHES)
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _match_block(docs: DataFrame, items: Items, least_score: float) -> DataFrame:
    def match(batch: pa.RecordBatch) -> pa.Table:
        words, first = word_hashes(batch["text"], lower=True, separators=NOT_ALNUM)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for text, item, a, b in _passages(items, words, first, least_score):
            score, begin, end = align(items.words[items.first[item] : items.first[item + 1]], words[a:b])
            if score >= least_score and score > best.get((text, item), (0.0,))[0]:
                best[text, item] = score, int(a - first[text]) + begin, int(a - first[text]) + end
        texts = pa.array([t for t, _ in best], pa.int64())
        ids = items.ids[np.array([i for _, i in best], np.int64)]
        columns = list(zip(*best.values(), strict=True)) or [[], [], []]
        return pa.table(
            {
                "doc_id": batch["doc_id"].take(texts),
                "item_id": pa.array(ids, pa.int64(), mask=ids == -(1 << 63)),
                "score": pa.array(columns[0], pa.float64()),
                "first_word": pa.array(columns[1], pa.int64()),
                "last_word": pa.array(columns[2], pa.int64()),
            }
        )

    return docs.mapInArrow(S.batches(match), MATCHES)


def leaked_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with a score for how closely."""
    return benchmark_matches(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
