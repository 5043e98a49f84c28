"""Passages that documents copy from earlier text, found by relative Lempel-Ziv parsing.

The corpus is its own reference, cut into blocks (the shards). Parsing a
document greedily against a block factors it into runs of words that the block
holds too. Comparing every document with every block is out of reach, so the
blocks' indexes meet by content:

1. Each window of ``window`` words picks its smallest ``seed``-word hash, so
   equal windows pick equal seeds wherever they stand. One seed stands for about
   seven windows; seeds that only one place has are dropped.
2. Windows around the other seeds look up the earliest document that holds them.
3. Consecutive windows with one source form a factor. Factors are at least
   ``window`` words long; windows across a factor's end have had their own lookup,
   so no copy is missed where two factors meet.

Window hashes have 64 bits: among n distinct windows about n**2 / 2**65 pairs
collide, one in a thousand runs at 10**8 words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import shards as S
from staffline.llm.tokens import Words, covered, inside, mix, pieces, run_hashes, sliding_min, text_buffer, word_hashes

WINDOW, SEED = 20, 8

FACTOR = "array<struct<first_word:bigint,last_word:bigint,source_doc_id:bigint>>"


class _Windows:
    """All windows of a shard: their seeds, and which lie in one document."""

    def __init__(self, table: pa.Table, window: int, seed: int):
        self.words, self.first = word_hashes(table["text"])
        self.at = np.flatnonzero(inside(self.first, window))
        self.window = window
        seeds = sliding_min(run_hashes(self.words, seed), window - seed + 1)
        # The smallest hashes begin with zeros; mixed again, they spread over all buckets.
        self.seed = mix(seeds[self.at]) if len(self.at) else np.zeros(0, np.uint64)

    def seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct seeds, and which of them stand in two places of this shard."""
        if not len(self.at):
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        new = np.ones(len(self.at), bool)
        new[1:] = (self.seed[1:] != self.seed[:-1]) | (np.diff(self.at) > 1)
        keys, n = np.unique(self.seed[new], return_counts=True)
        return keys, n > 1

    def hashes(self) -> np.ndarray:
        return run_hashes(self.words, self.window)[self.at] if len(self.at) else np.zeros(0, np.uint64)

    def document(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, self.at[at], "right") - 1


def _shared_seeds(table: pa.Table) -> pa.Table:
    """For each shard's seeds, in the order sent: whether another shard has them."""
    keys, n = S.unpack(table, "keys", np.uint64)
    _, back, count = np.unique(keys, return_inverse=True, return_counts=True)
    shared = np.split(count[back] > 1, np.cumsum(n)[:-1])
    return pa.table({"shard": table["shard"], "bucket": table["bucket"], "shared": pa.array([x.tobytes() for x in shared], pa.binary())})


def _earliest(table: pa.Table) -> pa.Table:
    """For each shard: those of its windows that a smaller document id of another shard has, and that id."""
    keys, n = S.unpack(table, "keys", np.uint64)
    docs, _ = S.unpack(table, "extra", np.int64)
    order = np.lexsort((docs, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    source = np.empty_like(docs)
    source[order] = docs[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    ends, out = np.cumsum(n), []
    for a, b in zip(ends - n, ends, strict=True):
        found = source[a:b] < docs[a:b]
        out.append((keys[a:b][found].tobytes(), source[a:b][found].tobytes()))
    return pa.table({"shard": table["shard"], "keys": pa.array([x[0] for x in out], pa.binary()), "sources": pa.array([x[1] for x in out], pa.binary())})


def _sources(windows: _Windows, table: pa.Table, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Windows that also start earlier, and the document of an earlier start."""
    ids, hashes = S.ids_of(table), windows.hashes()
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.append(True, ranked[1:] != ranked[:-1])[: len(order)]
    del ranked
    earlier = np.empty_like(order)
    earlier[order] = np.repeat(order[new], np.diff(np.append(np.flatnonzero(new), len(order))))
    del order, new
    copied = earlier < np.arange(len(hashes))
    source = ids[windows.document(earlier)] if len(hashes) else np.zeros(0, np.int64)
    keys, _ = S.unpack(answers, "keys", np.uint64)
    if len(keys) and len(hashes):
        docs, _ = S.unpack(answers, "sources", np.int64)
        order = np.argsort(keys)
        at = np.minimum(np.searchsorted(keys[order], hashes), len(keys) - 1)
        found = keys[order][at] == hashes
        source = np.where(found, docs[order][at], source)
        copied |= found
    return np.flatnonzero(copied), source


def _factors(windows: _Windows, copied: np.ndarray, source: np.ndarray) -> list[list[dict]]:
    out: list[list[dict]] = [[] for _ in windows.first[1:]]
    if len(copied):
        doc = windows.document(copied)
        new = np.ones(len(copied), bool)
        new[1:] = (np.diff(windows.at[copied]) > 1) | (np.diff(doc) > 0) | (np.diff(source[copied]) != 0)
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(copied)) - 1
        base = windows.first[doc[begin]]
        for d, a, b, s in zip(doc[begin].tolist(), (windows.at[copied[begin]] - base).tolist(), (windows.at[copied[end]] - base + windows.window - 1).tolist(), source[copied[begin]].tolist(), strict=True):
            out[d].append({"first_word": a, "last_word": b, "source_doc_id": s})
    return out


def _without(table: pa.Table, removed: np.ndarray, first: np.ndarray, layout: bool) -> pa.Array:
    """The texts without the removed words: in their old layout, or joined by single spaces."""
    data, offsets = text_buffer(table["text"])
    parts, ends = [], [np.zeros(1, np.int64)]
    for a, b in pieces(offsets):
        own = offsets[a : b + 1] - offsets[a]
        part = data[offsets[a] : offsets[b]].copy()
        words = Words(part, own)
        gone = removed[first[a] : first[b]]
        step = np.zeros(len(part) + 1, np.int32)
        if layout:
            stop = np.append(words.start[1:], len(part))
            stop = np.minimum(stop, own[1:][words.texts()])
            np.add.at(step, words.start[gone], -1)
            np.add.at(step, stop[gone], 1)
            keep = np.cumsum(step[:-1]) == 0
        else:
            start, end, text = words.start[~gone], words.end[~gone], words.texts()[~gone]
            more = np.zeros(len(start), bool)
            more[:-1] = text[1:] == text[:-1]
            part[end[more]] = 0x20
            step[start] += 1
            np.add.at(step, end + more, -1)
            keep = np.cumsum(step[:-1]) > 0
        parts.append(part[keep])
        total = np.zeros(len(part) + 1, np.int64)
        np.cumsum(keep, out=total[1:])
        ends.append(total[own[1:]] + ends[-1][-1])
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(np.concatenate(ends)), pa.py_buffer(np.concatenate(parts) if parts else b"")).cast(pa.string())


def remove_repeats(docs: DataFrame, window: int = WINDOW, seed: int = SEED, layout: bool = True, carry: Sequence[str] = (), shard_bytes: int = S.SHARD_BYTES) -> DataFrame:
    """Each document without the words that a window copied from earlier text covers.

    ``docs`` needs doc_id and text; other columns are ignored. Earlier means a
    smaller id (null first), or an earlier place in the same document; rows that
    share an id count in the order of their texts. Windows are judged on the input,
    not on what is left. Returns a row for each input row: doc_id, n_words,
    n_removed, text (in its old layout, or as words joined by single spaces) and
    factors: runs of copied words with a document that has them earlier; then the
    columns of ``docs`` named in ``carry``. A null
    or blank text has no words and gives an empty text.
    """
    if not 0 < seed <= window:
        raise ValueError("seed must be between 1 and window words")
    count = S.shard_count(docs, shard_bytes)
    dealt = S.deal(docs, count, carry)

    def ask_seeds(table: pa.Table) -> pa.Table:
        return S.messages(_Windows(table, window, seed).seeds()[0], None, S.shard_of(table), count)

    def ask_sources(table: pa.Table, answers: pa.Table) -> pa.Table:
        windows = _Windows(table, window, seed)
        keys, repeated = windows.seeds()
        repeated = repeated | S.unpack(answers.sort_by("bucket"), "shared", np.bool_)[0]
        likely = np.flatnonzero(repeated[np.searchsorted(keys, windows.seed)]) if len(keys) else np.zeros(0, np.int64)
        hashes, first = np.unique(windows.hashes()[likely], return_index=True)
        return S.messages(hashes, S.ids_of(table)[windows.document(likely[first])], S.shard_of(table), count)

    def parse(table: pa.Table, answers: pa.Table) -> pa.Table:
        windows = _Windows(table, window, seed)
        copied, source = _sources(windows, table, answers)
        removed = covered(windows.at[copied], window, len(windows.words))
        total = np.append(0, np.cumsum(removed))
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_words": pa.array(np.diff(windows.first), pa.int64()),
                "n_removed": pa.array(np.diff(total[windows.first]), pa.int64()),
                "text": _without(table, removed, windows.first, layout),
                "factors": pa.array(_factors(windows, copied, source), pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("source_doc_id", pa.int64())]))),
            }
            | ({"carried": table["carried"].cast(pa.struct([(f.name, f.type) for f in table["carried"].type]))} if carry else {})
        )

    shared = S.by_bucket(S.by_shard(dealt, ask_seeds, S.MESSAGE), _shared_seeds, "shard int, bucket int, shared binary")
    earliest = S.by_bucket(S.with_answers(dealt, shared, ask_sources, S.MESSAGE), _earliest, "shard int, keys binary, sources binary")
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, text string, factors {FACTOR}"
    if not carry:
        return S.with_answers(dealt, earliest, parse, schema)
    found = S.with_answers(dealt, earliest, parse, f"{schema}, carried {dealt.schema['carried'].dataType.simpleString()}")
    return found.select("doc_id", "n_words", "n_removed", "text", "factors", "carried.*")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats 20 or more words of earlier text, and a digest of the rest."""
    kept = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"), layout=False)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), F.size("factors").alias("n_factors"))
