"""Byte strings that documents share, found with suffix arrays built by two-stage sorting.

Only text around strings that occur twice is sorted. Each ``length``-byte window
picks its smallest ``seed``-byte hash; neighbouring windows with one seed form a
snippet. Snippets of a seed that stands in one place only are dropped; the others
meet by seed, and each task sorts the suffixes of its snippets.

Two-stage sorting orders the suffixes that are smaller than their successor
directly. Every other suffix follows from a scan of the buckets of first bytes in
ascending order, as its successor is in place before it. Neighbours in the order
that share ``length`` bytes are equal windows, compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import shards as S
from staffline.llm.tokens import inside, mix, pieces, powers, prefix_hashes, range_hashes, rolling, sliding_min, text_buffer

LENGTH, SEED = 50, 20

#: Windows of one snippet at most; longer runs of one seed are periodic text, whose parts repeat.
SNIPPET_WINDOWS = 64

#: Snippets around one seed beyond which its windows are dealt one by one, by their whole content.
COMMON_SEED = 20_000

#: Bytes sorted at once, unless one seed has more.
SORT_BYTES = 1 << 20

#: Never part of UTF-8, so no window across two snippets equals one inside.
BETWEEN = 0xFF

SNIPPETS = "bucket int, shard int, seeds binary, docs binary, places binary, sizes binary, snippets binary"


def leading_words(text: np.ndarray, depth: int) -> np.ndarray:
    """For each position the next eight bytes as one number that sorts like them."""
    padded = np.zeros(len(text) + depth + 8, np.uint8)
    padded[: len(text)] = text
    out = np.zeros(len(padded) - 7, np.uint64)
    for k in range(8):
        out |= padded[k : k + len(out)].astype(np.uint64) << np.uint64(56 - 8 * k)
    return out


def sort_directly(at: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` bytes; only ties look further."""
    order = at[np.argsort(words[at])]
    key = words[order]
    new = np.ones(len(order), bool)
    new[1:] = key[1:] != key[:-1]
    for skip in range(8, depth, 8):
        tied = ~new
        tied[:-1] |= ~new[1:]
        rows = np.flatnonzero(tied)
        if not len(rows):
            break
        group, key = np.cumsum(new)[rows], words[order[rows] + skip]
        turn = np.lexsort((key, group))
        order[rows], key = order[rows][turn], key[turn]
        new[rows[1:]] |= (key[1:] != key[:-1]) & (np.diff(rows) == 1)
    return order


def suffix_array(text: np.ndarray, depth: int, words: np.ndarray | None = None) -> np.ndarray:
    """Starts of all suffixes, ordered by their first ``depth`` bytes at least."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    words = leading_words(text, depth) if words is None else words
    step = np.full(n, -1, np.int16)
    step[:-1] = np.diff(text.astype(np.int16))
    turn = np.where(step != 0, np.arange(n), n - 1)
    smaller = step[np.minimum.accumulate(turn[::-1])[::-1]] > 0
    direct = sort_directly(np.flatnonzero(smaller), words, depth)
    cuts = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        found = induced[byte]
        last = np.concatenate(found) if found else np.zeros(0, np.int64)
        while len(last):
            before = last[last > 0] - 1
            last = before[text[before] == byte]
            found.append(last)
        bucket = np.concatenate([*found, direct[cuts[byte] : cuts[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        if len(before):
            first = text[before]
            before = before[np.argsort(first, kind="stable")]
            ends = np.cumsum(np.bincount(first, minlength=256))
            for b in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
                induced[b].append(before[ends[b - 1] if b else 0 : ends[b]])
    return np.concatenate(out)


def share_prefix(order: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """For neighbours in suffix order: whether their common prefix has ``length`` bytes."""
    same = np.ones(max(0, len(order) - 1), bool)
    for skip in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        rows = np.flatnonzero(same)
        same[rows] = words[order[rows] + skip] == words[order[rows + 1] + skip]
    return same


def held_earlier(text: np.ndarray, docs: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Of windows at ``starts``: which ones also stand in a document with a smaller id. docs: the id at each start."""
    words = leading_words(text, length)
    rank = np.full(len(text), -1)
    rank[starts] = np.arange(len(starts))
    order = rank[suffix_array(text, length, words)]
    order = order[order >= 0]
    new = np.append(True, ~share_prefix(starts[order], words, length))[: len(order)]
    out = np.zeros(len(starts), bool)
    if len(order):
        least = np.minimum.reduceat(docs[order], np.flatnonzero(new))
        out[order] = least[np.cumsum(new) - 1] < docs[order]
    return out


class _Snippets:
    """Runs of windows with one seed: seed, first window, number of windows and a hash of the bytes."""

    def __init__(self, table: pa.Table, length: int, seed: int):
        self.data, self.offsets = text_buffer(table["text"])
        found = [np.zeros((4, 0), np.uint64)]
        for a, b in pieces(self.offsets):
            own = self.offsets[a : b + 1] - self.offsets[a]
            part = self.data[self.offsets[a] : self.offsets[b]]
            if len(part) < length:
                continue
            prefix = prefix_hashes(part)
            at = np.flatnonzero(inside(own, length))
            # The smallest hashes begin with zeros; mixed again, they spread over all buckets.
            least = mix(sliding_min(rolling(prefix, seed), length - seed + 1)[at])
            if not len(at):
                continue
            new = np.ones(len(at), bool)
            new[1:] = (least[1:] != least[:-1]) | (np.diff(at) > 1)
            begin = np.flatnonzero(new)
            size = np.diff(np.append(begin, len(at)))
            if size.max() > SNIPPET_WINDOWS:
                part_of = np.repeat(begin, size)
                new |= (np.arange(len(at)) - part_of) % SNIPPET_WINDOWS == 0
                begin = np.flatnonzero(new)
                size = np.diff(np.append(begin, len(at)))
            first = at[begin]
            found.append(np.stack([least[begin], (first + self.offsets[a]).astype(np.uint64), size.astype(np.uint64), range_hashes(prefix, first, first + size + length - 1)]))
        self.seed, first, size, self.content = np.concatenate(found, axis=1)
        self.first, self.size = first.astype(np.int64), size.astype(np.int64)

    def seeds(self) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(self.seed, return_counts=True)


def _take(data: np.ndarray, start: np.ndarray, size: np.ndarray, gap: int = 0) -> np.ndarray:
    """The byte ranges in a row, each followed by ``gap`` bytes more."""
    total = size + gap
    at = np.arange(int(total.sum())) + np.repeat(start - np.append(0, np.cumsum(total)[:-1]), total)
    return data[np.minimum(at, max(0, len(data) - 1))] if len(data) else np.zeros(0, np.uint8)


def window_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    weights = powers(0x9E3779B97F4A7C15, length)
    out = np.zeros(len(starts), np.uint64)
    for k in range(length):
        out += (data[starts + k].astype(np.uint64) + np.uint64(1)) * weights[k]
    return mix(out)


def _send(keys: np.ndarray, docs: np.ndarray, places: np.ndarray, sizes: np.ndarray, data: np.ndarray, shard: int, buckets: int) -> dict[str, list]:
    order = np.argsort(keys, kind="stable")
    keys, docs, places, sizes = keys[order], docs[order], places[order], sizes[order]
    out: dict[str, list] = {name: [] for name in ("bucket", "shard", "seeds", "docs", "places", "sizes", "snippets")}
    for b, cut in zip(*S.cut(S.bucket_of(keys, buckets)), strict=True):
        mine = slice(*cut)
        row = (b, shard, keys[mine].tobytes(), docs[mine].tobytes(), places[mine].astype(np.int32).tobytes(), sizes[mine].astype(np.uint8).tobytes(), _take(data, places[mine], sizes[mine]).tobytes())
        for name, value in zip(out, row, strict=True):
            out[name].append(value)
    return out


def _common(table: pa.Table) -> pa.Table:
    """For each shard's seeds, in the order sent: 0 if no other shard has it, 1 if one has, 2 if it is very common."""
    keys, n = S.unpack(table, "keys", np.uint64)
    count, _ = S.unpack(table, "extra", np.int64)
    found, back, times = np.unique(keys, return_inverse=True, return_counts=True)
    total = np.bincount(back, count, len(found))
    kind = ((times > 1).astype(np.uint8) + (total > COMMON_SEED))[back]
    return pa.table({"shard": table["shard"], "bucket": table["bucket"], "kind": pa.array([x.tobytes() for x in np.split(kind, np.cumsum(n)[:-1])], pa.binary())})


def remove_shared_strings(docs: DataFrame, length: int = LENGTH, seed: int = SEED, shard_bytes: int = S.SHARD_BYTES) -> DataFrame:
    """Each document without the bytes of ``length``-byte strings that also start in a document with a smaller id.

    ``docs`` needs doc_id and text; other columns are ignored. Texts are their
    UTF-8 bytes; strings are judged on the input, not on what is left. Rows with
    the same id don't count against each other, and a null id is the smallest.
    Returns a row for each input row: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept, the other bytes, which need not be valid UTF-8. A null
    text counts as empty.
    """
    if not 0 < seed <= length or not 8 <= length <= 128:
        raise ValueError("length must be between 8 and 128 bytes, and seed no longer")
    count = S.shard_count(docs, shard_bytes)
    dealt = S.deal(docs, count)

    def ask_seeds(table: pa.Table) -> pa.Table:
        keys, n = _Snippets(table, length, seed).seeds()
        return S.messages(keys, n, S.shard_of(table), count)

    def send_snippets(table: pa.Table, answers: pa.Table) -> pa.Table:
        x = _Snippets(table, length, seed)
        keys, n = x.seeds()
        kind = np.maximum(S.unpack(answers.sort_by("bucket"), "kind", np.uint8)[0], n > 1)
        kind = kind[np.searchsorted(keys, x.seed)] if len(keys) else np.zeros(0, np.uint8)
        ids = S.ids_of(table)
        doc = ids[np.searchsorted(x.offsets, x.first, "right") - 1] if len(x.first) else np.zeros(0, np.int64)
        rows = np.flatnonzero(kind == 1)
        key, place, size, who, content = x.seed[rows], x.first[rows], x.size[rows] + length - 1, doc[rows], x.content[rows]
        if len(common := np.flatnonzero(kind > 1)):
            at = _take(np.arange(len(x.data)), x.first[common], x.size[common])
            whole = window_hashes(x.data, at, length)
            key, content = np.append(key, whole), np.append(content, whole)
            place, size, who = np.append(place, at), np.append(size, np.full(len(at), length)), np.append(who, np.repeat(doc[common], x.size[common]))
        # Of equal snippets here only those of the smallest id go on; the others are known to repeat.
        _, back = np.unique(content, return_inverse=True)
        least = np.full(back.max() + 1 if len(back) else 0, np.iinfo(np.int64).max)
        np.minimum.at(least, back, who)
        first = who == least[back] if len(back) else np.zeros(0, bool)
        out = _send(key[first], who[first], place[first], size[first], x.data, S.shard_of(table), count)
        if (~first).any():
            row = (S.shard_of(table) % count, S.shard_of(table), None, None, place[~first].astype(np.int32).tobytes(), size[~first].astype(np.uint8).tobytes(), None)
            for name, value in zip(out, row, strict=True):
                out[name].append(value)
        return pa.table(out, schema=pa.schema([("bucket", pa.int32()), ("shard", pa.int32()), *((name, pa.binary()) for name in list(out)[2:])]))

    def compare(table: pa.Table) -> pa.Table:
        known = table["seeds"].is_null()
        done, table = table.filter(known), table.filter(pa.compute.invert(known))
        seeds, n = S.unpack(table, "seeds", np.uint64)
        ids, places = S.unpack(table, "docs", np.int64)[0], S.unpack(table, "places", np.int32)[0]
        sizes, data = S.unpack(table, "sizes", np.uint8)[0].astype(np.int64), S.unpack(table, "snippets", np.uint8)[0]
        shard = np.repeat(table["shard"].to_numpy(), n)
        starts = np.append(0, np.cumsum(sizes))
        # Equal snippets are sorted once, for the smallest id; the ids above it have them earlier as a whole.
        snippets = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(starts), pa.py_buffer(data)])
        code = snippets.dictionary_encode().indices.to_numpy() if len(sizes) else np.zeros(0, np.int64)
        _, first = np.unique(code, return_index=True)
        least = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(least, code, ids)
        later = ids > least[code]
        found = [(shard[later], places[later].astype(np.int64), sizes[later])]
        own = np.flatnonzero(~later)
        own = own[np.argsort(code[own], kind="stable")]
        begin = np.searchsorted(code[own], np.arange(len(first) + 1))
        for rows in _sort_groups(seeds[first], sizes[first]):
            part, offset, size = _held(data, starts[first[rows]], sizes[first[rows]], least[rows], length)
            part = rows[part]
            copies = begin[part + 1] - begin[part]
            at = own[np.arange(int(copies.sum())) + np.repeat(begin[part] - np.append(0, np.cumsum(copies)[:-1]), copies)]
            found.append((shard[at], places[at] + np.repeat(offset, copies), np.repeat(size, copies)))
        where, place, size = (np.concatenate(x) for x in zip(*found, strict=True))
        turn = np.argsort(where, kind="stable")
        where, place, size = where[turn], place[turn], size[turn]
        cuts = np.flatnonzero(np.diff(where, prepend=-1)) if len(where) else np.zeros(0, np.int64)
        ends = np.append(cuts[1:], len(where)) if len(where) else cuts
        return pa.table(
            {
                "shard": pa.array([*where[cuts].tolist(), *done["shard"].to_pylist()], pa.int32()),
                "places": pa.array([*(place[i:j].astype(np.int32).tobytes() for i, j in zip(cuts, ends, strict=True)), *done["places"].to_pylist()], pa.binary()),
                "sizes": pa.array([*(size[i:j].astype(np.uint8).tobytes() for i, j in zip(cuts, ends, strict=True)), *done["sizes"].to_pylist()], pa.binary()),
            }
        )

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        data, offsets = text_buffer(table["text"])
        places, sizes = S.unpack(answers, "places", np.int32)[0], S.unpack(answers, "sizes", np.uint8)[0]
        step = np.zeros(len(data) + 1, np.int32)
        np.add.at(step, places, 1)
        np.add.at(step, places + sizes, -1)
        gone = np.cumsum(step[:-1]) > 0
        begin = gone.copy()
        begin[1:] &= ~gone[:-1]
        begin[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]
        removed, spans = np.append(0, np.cumsum(gone))[offsets], np.append(0, np.cumsum(begin))[offsets]
        kept = data[~gone]
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_bytes": pa.array(np.diff(offsets), pa.int64()),
                "n_removed": pa.array(np.diff(removed), pa.int64()),
                "n_spans": pa.array(np.diff(spans), pa.int64()),
                "kept": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets - removed)), pa.py_buffer(kept)]).cast(pa.binary()),
            }
        )

    common = S.by_bucket(S.by_shard(dealt, ask_seeds, S.MESSAGE), _common, "shard int, bucket int, kind binary")
    repeats = S.by_bucket(S.with_answers(dealt, common, send_snippets, SNIPPETS), compare, "shard int, places binary, sizes binary")
    return S.with_answers(dealt, repeats, cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def _sort_groups(seeds: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Snippets whose seed has several, in runs of about SORT_BYTES that keep a seed's snippets together."""
    order = np.argsort(seeds, kind="stable")
    new = np.append(True, np.diff(seeds[order]) != 0)[: len(order)]
    begin = np.append(np.flatnonzero(new), len(order))
    order = order[np.repeat(np.diff(begin) > 1, np.diff(begin))]
    begin = np.append(np.flatnonzero(np.append(True, np.diff(seeds[order]) != 0)[: len(order)]), len(order))
    total = np.append(0, np.cumsum(sizes[order] + 1))[begin]
    a = 0
    while a < len(begin) - 1:
        b = max(a + 1, int(np.searchsorted(total, total[a] + SORT_BYTES, "right")) - 1)
        yield order[begin[a] : begin[b]]
        a = b


def _held(data: np.ndarray, start: np.ndarray, size: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of snippets that a document with a smaller id has too: which snippet, where in it, and how long."""
    text = _take(data, start, size, gap=1)
    at = np.cumsum(size + 1) - size - 1
    text[at + size] = BETWEEN
    windows = size - length + 1
    starts = np.arange(int(windows.sum())) + np.repeat(at - np.append(0, np.cumsum(windows)[:-1]), windows)
    gone = np.flatnonzero(held_earlier(text, np.repeat(docs, windows), starts, length))
    snippet = np.repeat(np.arange(len(size)), windows)[gone]
    first = np.flatnonzero(np.append(True, (np.diff(gone) > 1) | (np.diff(snippet) > 0))[: len(gone)])
    return snippet[first], starts[gone[first]] - at[snippet[first]], np.diff(np.append(first, len(gone))) + length - 1


def shared_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many bytes of each document stand in 50-byte strings of earlier documents, and a digest of the rest."""
    kept = remove_shared_strings(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
