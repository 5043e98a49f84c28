"""Files of token ids, compressed by grammar, from which any document can be read alone.

Documents are written in the order of their ids, a few million tokens to a shard. Each
shard is compressed by Re-Pair: the most frequent pairs of neighbouring ids become new
symbols, again and again, until no pair is frequent. No symbol reaches across the end of
a document. A shard is one row of a Parquet table with

- ``part`` and ``before``: the part of the table, and how many ids of it come first;
- ``doc_ids``, and ``symbols``: how many symbols each document has;
- ``left`` and ``right``: the two symbols that each rule stands for, the first rule being
  symbol number ``base``;
- ``lengths``: how many ids each rule expands to, so that readers find a place without
  expanding what is before it;
- ``sequence``: the symbols of all documents in a row.

The last four are little-endian unsigned numbers of 32 bits.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import repeat
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm import shards as S
from staffline.llm.bpe import tokenizer
from staffline.llm.tokens import WHITE, Words, pieces, ranges, text_buffer
from staffline.session import new_run_dir

END = 1

#: Ids of a shard, about; a longer document has one to itself.
SHARD_IDS = 2 << 20

#: How often a pair must occur to become a rule.
LEAST = 16

#: Pairs that are frequent enough become rules together; once none is left, one in so many suffices.
STEP = 16

#: Symbols have 16 bits, so that pairs have 32. The last one stands for none.
NO_SYMBOL, NO_PAIR = 0xFFFF, np.uint32(0xFFFFFFFF)

#: How the vocabulary marks the last token of a word.
WORD_END = "</w>"

KEPT_WORDS, TOGETHER = 200_000, 200

#: Marks that are tokens of their own behind a letter.
MARK = np.zeros(256, bool)
MARK[list(b".,;:!?")] = True

AS_WRITTEN = bytes(range(256))
LOWER, BLANKS = AS_WRITTEN.lower(), bytes(np.flatnonzero(WHITE).tolist())

ASCII_LETTER = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])

#: Small letters that Unicode's normal form C and lower case leave alone. No other letters are made of their bytes only.
SMALL_LETTERS = ascii_lowercase + "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7)

#: Words by their characters: these small letters only, other letters too, and others.
SMALL, LETTERS, OTHERS = 0, 1, 2
KIND = np.where(ASCII_LETTER | (np.arange(256) >= 0x80), LETTERS, OTHERS).astype(np.uint8)
KIND[list(SMALL_LETTERS.encode())] = SMALL

SHARD = "part int, before bigint, ids bigint, base int, doc_ids array<bigint>, symbols array<bigint>, left binary, right binary, lengths binary, sequence binary"


@dataclass
class Grammar:
    """Symbols below ``base`` are ids; the others stand for two symbols each, smaller than themselves."""

    base: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, sequence: np.ndarray | None = None) -> np.ndarray:
        """The ids of some symbols, by default of all."""
        found, first, size = self.expansions
        sequence = self.sequence if sequence is None else sequence
        return found[ranges(first[sequence], size[sequence])]

    @cached_property
    def expansions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids that all symbols stand for in a row, and where each symbol's begin and how many they are."""
        rules = np.arange(self.base, self.base + len(self.left))
        while len(nested := np.flatnonzero(rules >= self.base)):
            rule = rules[nested] - self.base
            rules = np.repeat(rules, 1 + (rules >= self.base))
            nested = nested + np.arange(len(nested))
            rules[nested], rules[nested + 1] = self.left[rule], self.right[rule]
        size = np.append(np.ones(self.base, np.int64), self.lengths)
        return np.append(np.arange(self.base), rules), np.cumsum(size) - size, size

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the whole sequence; only symbols that hold some are expanded."""
        rule = self.sequence >= self.base
        size = np.ones(len(self.sequence), np.int64)
        size[rule] = self.lengths[self.sequence[rule] - self.base]
        ends = np.cumsum(size)
        a, b = np.searchsorted(ends, [start, stop - 1], "right")
        before = int(ends[a - 1]) if a else 0
        return self.expand(self.sequence[a : b + 1])[start - before : stop - before] if stop > start else self.sequence[:0]


def _alternate(same: np.ndarray) -> np.ndarray:
    """Which places to use where a pair overlaps itself, as in a run of one symbol: every other one. same: whether the next place does."""
    turn = np.ones(len(same) + 1, bool)
    run = np.flatnonzero(same)
    begins = np.append(True, np.diff(run) > 1)[: len(run)]
    turn[run + 1] = (run - run[begins][np.cumsum(begins) - 1]) % 2 == 1
    return turn


def _frequent(ordered: np.ndarray, often: int) -> np.ndarray:
    """Of sorted pairs those that occur so often."""
    found = ordered[: len(ordered) - often + 1]
    found = found[found == ordered[often - 1 :]] if len(ordered) >= often else ordered[:0]
    return found[np.append(True, found[1:] != found[:-1])[: len(found)]]


def _digest(pairs: np.ndarray) -> np.ndarray:
    """Numbers of 18 bits."""
    out = pairs * np.uint32(0x9E3779B1)
    return np.right_shift(out, np.uint32(14), out=out)


def _find(pairs: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs are among the chosen ones, which are sorted, and which of those they are."""
    # A small table passes over most other pairs. Chosen ones that share a digest are searched for.
    table = np.full(1 << 18, NO_SYMBOL, np.uint16)
    table[_digest(chosen)] = np.arange(len(chosen))
    kind = table.take(_digest(pairs), mode="clip")
    at = np.flatnonzero(kind != NO_SYMBOL).astype(np.int32)
    kind, pairs = kind[at], pairs[at]
    unsure = np.flatnonzero(chosen[kind] != pairs)
    kind[unsure] = np.minimum(np.searchsorted(chosen, pairs[unsure]), len(chosen) - 1)
    found = np.ones(len(at), bool)
    found[unsure] = chosen[kind[unsure]] == pairs[unsure]
    return at[found], kind[found]


def compress(ids: np.ndarray, ends: np.ndarray, base: int, least: int = LEAST) -> tuple[Grammar, np.ndarray]:
    """The grammar of a sequence, and how many symbols each document has. ends: where documents end.

    All pairs are counted once for each threshold. After that a pair can only be frequent if it
    has a new symbol or was frequent before, so that later passes look at such places alone.
    """
    sequence = ids.astype(np.uint32)
    last = np.zeros(len(ids), bool)
    last[ends - 1] = True
    none = np.zeros(0, np.uint32)
    left, right, lengths = [none], [none], np.zeros(0, np.int64)
    used, often, done = 0, max(least, len(ids) // 64), False
    while not done:
        # Symbols stay where they are until the next threshold; these name each one's neighbours.
        after, before = np.arange(1, len(sequence) + 1, dtype=np.int32), np.arange(-1, len(sequence), dtype=np.int32)
        closed = np.append(last, True)
        pairs = sequence[:-1] << np.uint32(16)
        pairs |= sequence[1:]
        pairs[last[:-1]] = NO_PAIR
        places = None
        while base + used < NO_SYMBOL:
            ordered = np.sort(pairs)
            ordered = ordered[: np.searchsorted(ordered, NO_PAIR)]
            while not len(chosen := _frequent(ordered, often)) and places is None and often > least:
                often = max(least, often // STEP)
            if not len(chosen):
                break
            order = np.empty(len(chosen), np.int32)
            order[np.argsort(np.searchsorted(ordered, chosen) - np.searchsorted(ordered, chosen, "right"), kind="stable")] = np.arange(len(chosen))
            del ordered
            at, kind = _find(pairs, chosen)
            del pairs
            at = frequent = at if places is None else places[at]
            turn = _alternate((after[at[:-1]] == at[1:]) & (kind[1:] == kind[:-1])) & (order < NO_SYMBOL - base - used)[kind]
            at, kind = at[turn], kind[turn]
            # Of pairs that overlap, the more frequent one stays.
            near, rank = after[at[:-1]] == at[1:], order[kind]
            stays = np.ones(len(at), bool)
            stays[1:] &= ~near | (rank[1:] < rank[:-1])
            stays[:-1] &= ~near | (rank[:-1] < rank[1:])
            at, kind = at[stays], kind[stays]
            has = np.bincount(kind, minlength=len(chosen)) > 0
            a, b = chosen[has] >> np.uint32(16), chosen[has] & np.uint32(0xFFFF)
            size = np.append(np.ones(base, np.int64), lengths)
            left.append(a)
            right.append(b)
            lengths = np.append(lengths, size[a] + size[b])
            gone = after[at]
            sequence[at] = (base + used + np.cumsum(has) - 1)[kind]
            sequence[gone] = NO_SYMBOL
            closed[at], closed[gone] = closed[gone], True
            after[at] = after[gone]
            before[after[at]] = at
            used += len(a)
            places = np.concatenate([frequent, at, before[at]])
            places = places[~closed[places]]
            places.sort()
            places = places[np.append(True, places[1:] != places[:-1])[: len(places)]]
            pairs = sequence[places] << np.uint32(16) | sequence[after[places]]
        kept = np.flatnonzero(sequence != NO_SYMBOL)
        sequence, last = sequence[kept], closed[kept]
        done = often == least or base + used == NO_SYMBOL
        often = max(least, often // STEP)
    return Grammar(base, np.concatenate(left), np.concatenate(right), lengths, sequence), np.diff(np.flatnonzero(last) + 1, prepend=0)


def split_marks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words, and where each text's begin; a mark behind a word's last letter is a word itself."""
    data, end = words.data, words.end
    before = data[np.maximum(end - 2, 0)]
    letter = ASCII_LETTER[before] | ((data[np.maximum(end - 3, 0)] == 0xC3) & (before != 0x97) & (before != 0xB7) & (end - words.start > 2))
    marked = np.flatnonzero(MARK[data[end - 1]] & letter & (end - words.start > 1)) if len(end) else np.zeros(0, np.int64)
    start, end = np.insert(words.start, marked + 1, end[marked] - 1), np.insert(end, marked, end[marked] - 1)
    return start, end, words.first + np.searchsorted(marked, words.first)


class WordCoder:
    """Ids of words. Each new word is encoded once; ``KEPT_WORDS`` at most are remembered, about.

    For tokenizers that drop white space, split at it, and split marks from letters.
    """

    def __init__(self, path: str, end: int):
        self.tokenizer, self.end = tokenizer(path), end
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.ends_word = np.array([(self.tokenizer.id_to_token(i) or "").endswith(WORD_END) for i in range(size)], bool)
        self.lowers = bool(self.tokenizer.normalizer) and self.tokenizer.normalizer.normalize_str("A") == "a"
        self.small = self._for_small_letters()
        self.known: dict[bytes, int] = {}
        self.ids, self.size, self.met_again = np.array([end], np.uint32), np.ones(1, np.int64), np.zeros(1, bool)

    def _for_small_letters(self):
        """The same model without the steps that leave words of small letters as they are, if this tokenizer's do."""
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        found, first, split = Tokenizer(self.tokenizer.model), self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        found.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        same = split and split.pre_tokenize_str(SMALL_LETTERS) == found.pre_tokenizer.pre_tokenize_str(SMALL_LETTERS)
        same = same and (not first or first.normalize_str(SMALL_LETTERS) == SMALL_LETTERS)
        return found if same and not any(x.content.isalpha() for x in self.tokenizer.get_added_tokens_decoder().values()) else self.tokenizer

    def _forget(self) -> None:
        """Keep words that were met again since the last time, of many those known for longest."""
        kept = np.flatnonzero(self.met_again)[: KEPT_WORDS // 2]
        words = np.array([None, *self.known], object)[kept].tolist()
        self.known = dict(zip(words, range(1, len(words) + 1), strict=True))
        kept = np.append(0, kept)
        self.ids, self.size = self.ids[ranges((np.cumsum(self.size) - self.size)[kept], self.size[kept])], self.size[kept]
        self.met_again = np.zeros(len(kept), bool)

    def _encode(self, words: list[bytes], small: bool) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids and sizes of words. Many are encoded as one text, unless some of them are split further."""
        ids, sizes, coder = [], [], self.small if small else self.tokenizer
        for k in range(0, len(words), TOGETHER):
            # One text a call: the tokenizer's results take far more room than the ids.
            some = words[k : k + TOGETHER]
            flat = np.array(coder.encode_batch_fast([b" ".join(some).decode()], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[flat]) + 1
            if len(ends) == len(some) and ends[-1] == len(flat):
                sizes.append(np.diff(ends, prepend=0))
            else:
                each = [x.ids for x in self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)]
                flat, ends = np.array([i for x in each for i in x], np.uint32), None
                sizes.append(np.array([len(x) for x in each], np.int64))
            ids.append(flat)
        return ids, sizes

    def codes(self, words: np.ndarray) -> np.ndarray:
        """A number for each of some different words, which names its place in ``ids``. The number 0 is the end of a text."""
        if len(self.known) > KEPT_WORDS:
            self._forget()
        code = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        self.met_again[code[code >= 0]] = True
        at = np.flatnonzero(code < 0)
        if len(at):
            # Words with other characters than letters are likely to be split further; they come last, together.
            new = words[at]
            size = np.fromiter(map(len, new), np.int64, len(new))
            kind = np.maximum.reduceat(KIND[np.frombuffer(b"".join(new), np.uint8)], np.cumsum(size) - size)
            order = np.argsort(kind, kind="stable")
            at, new, small = at[order], new[order].tolist(), np.count_nonzero(kind == SMALL)
            code[at] = np.arange(len(self.size), len(self.size) + len(new))
            self.known.update(zip(new, code[at].tolist(), strict=True))
            found = self._encode(new[:small], True), self._encode(new[small:], False)
            self.ids = np.concatenate([self.ids, *(x for ids, _ in found for x in ids)])
            self.size = np.concatenate([self.size, *(x for _, sizes in found for x in sizes)])
            self.met_again = np.append(self.met_again, np.zeros(len(new), bool))
        return code

    def encode(self, column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by the end, and where they end."""
        data, offsets = text_buffer(column)
        ids, ends, total = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], 0
        for a, b in pieces(offsets, 2 << 20):
            start, end, first = split_marks(Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))
            size = end - start
            letters = data[offsets[a] : offsets[b]].tobytes()
            # Special tokens are spelt in lower case; others' capitals must not make one.
            letters = letters.translate(LOWER if self.lowers and b"<|" not in letters else AS_WRITTEN, BLANKS)
            spelt = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(np.append(0, np.cumsum(size))), pa.py_buffer(letters)]).dictionary_encode()
            code = np.insert(self.codes(spelt.dictionary.to_numpy(zero_copy_only=False))[spelt.indices.to_numpy()], first[1:], 0)
            length = self.size[code]
            ids.append(self.ids[ranges((np.cumsum(self.size) - self.size)[code], length)])
            ends.append(np.cumsum(length)[first[1:] + np.arange(b - a)] + total)
            total += len(ids[-1])
        return np.concatenate(ids), np.concatenate(ends)


@cache
def word_coder(path: str, end: int) -> WordCoder:
    """One for all tasks of a Python worker, so that each finds the words of those before it."""
    return WordCoder(path, end)


def _shards(batches: Iterator[pa.RecordBatch], coder: WordCoder, shard_ids: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, token ids and ends of documents, a shard at a time."""
    held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

    def joined() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        before = np.cumsum([0, *(len(ids) for _, ids, _ in held)])
        return pa.concat_arrays([x[0] for x in held]), np.concatenate([x[1] for x in held]), np.concatenate([x[2] + n for x, n in zip(held, before, strict=False)])

    for batch in batches:
        texts = batch["text"]
        size = pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
        for a, b in pieces(np.append(0, np.cumsum(size)), 4 * shard_ids):
            held.append((batch["doc_id"].slice(a, b - a), *coder.encode(texts.slice(a, b - a))))
            if sum(len(ids) for _, ids, _ in held) >= shard_ids:
                found = joined()
                held.clear()
                yield found
    if held:
        yield joined()


def write_token_files(docs: DataFrame, path: str, folder: str, end: int = END, shard_ids: int = SHARD_IDS) -> None:
    """Write the token ids of ``docs`` to the new ``folder``, in ascending order of doc_id.

    ``docs`` needs doc_id and text; other columns are ignored. A null id comes first, rows
    with one id go by their texts. ``path`` names the file, readable on every executor, of a
    tokenizer as :class:`WordCoder` needs it, with less than 65536 ids. Each text is followed
    by the id ``end``, so a null or blank one is an end only. No special tokens are added.
    """
    base = max(tokenizer(path).get_vocab_size(with_added_tokens=True), end + 1)
    if base > NO_SYMBOL:
        raise ValueError("the tokenizer has more ids than a symbol can hold")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for doc_ids, ids, ends in _shards(batches, word_coder(path, end), shard_ids):
            found, symbols = compress(ids, ends, base)
            packed = {n: pa.array([getattr(found, n).astype("<u4").tobytes()], pa.binary()) for n in ("left", "right", "lengths", "sequence")}
            numbers = {"part": pa.array([part], pa.int32()), "before": pa.array([before], pa.int64()), "ids": pa.array([len(ids)], pa.int64()), "base": pa.array([base], pa.int32())}
            lists = {"doc_ids": pa.array([doc_ids.to_pylist()], pa.list_(pa.int64())), "symbols": pa.array([symbols], pa.list_(pa.int64()))}
            before += len(ids)
            yield pa.record_batch(numbers | lists | packed)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Rows of one id, or of none, may fill several parts; the digest keeps their order.
    rows = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
    rows.mapInArrow(write, SHARD).write.parquet(folder)


def grammar_of(row: dict) -> Grammar:
    """The grammar that a row of the files holds."""
    return Grammar(row["base"], *(np.frombuffer(row[n], "<u4").astype(np.int64) for n in ("left", "right", "lengths", "sequence")))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of the files: doc_id, start (ids of all documents before it) and token_ids."""
    files = spark.read.schema(SHARD).parquet(folder)
    # One row for each part of the table.
    parts = files.groupBy("part").agg(F.sum("ids").alias("ids"))
    parts = S.written(parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("first")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = batch.slice(row, 1).to_pylist()[0]
                found = grammar_of(shard)
                ends = np.append(0, np.cumsum(shard["symbols"]))
                size = np.append(np.ones(found.base, np.int64), found.lengths)[found.sequence]
                at = np.append(0, np.cumsum(size))[ends]
                for a, b in pieces(at, 1 << 19):
                    lists = pa.ListArray.from_arrays(pa.array(at[a : b + 1] - at[a], pa.int32()), pa.array(found.expand(found.sequence[ends[a] : ends[b]]), pa.int32()))
                    yield pa.record_batch({"doc_id": pa.array(shard["doc_ids"][a:b], pa.int64()), "part": pa.array([shard["part"]] * (b - a), pa.int32()), "start": pa.array(at[a:b] + shard["before"]), "token_ids": lists})

    rows = files.drop("ids").mapInArrow(read, "doc_id bigint, part int, start bigint, token_ids array<int>")
    return rows.join(parts, "part").select("doc_id", (F.col("first") + F.col("start")).alias("start"), "token_ids")


def with_checksums(found: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32: the checksum of the ids as little-endian unsigned numbers of 32 bits."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch["token_ids"].flatten().to_numpy().astype("<u4")
        size = pa.compute.list_value_length(batch["token_ids"]).to_numpy()
        ends = np.cumsum(size)
        checks = [zlib.crc32(ids[a:b]) for a, b in zip((ends - size).tolist(), ends.tolist(), strict=True)]
        return pa.record_batch({"doc_id": batch["doc_id"], "start": batch["start"], "n_tokens": pa.array(size, pa.int64()), "ids_crc32": pa.array(checks, pa.int64())})

    return found.mapInArrow(S.batches(work), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def default_tokenizer() -> str:
    """The 49k vocabulary of words in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's ids stand in the compressed files, and a checksum of what is read back."""
    folder = new_run_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{source_dir}/documents.parquet"), default_tokenizer(), folder)
    return with_checksums(read_token_files(spark, folder))
