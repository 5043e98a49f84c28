"""Byte-level BPE encoding that encodes text shared between documents once.

Texts are cut into chunks at places that their content decides, so equal passages
give equal chunks wherever they stand. A batch's distinct chunks are encoded once
and their tokens copied to every place. Texts are cut only where the tokenizer's
pattern always splits, before a space that leads a word, so the tokens of all chunks
in a row are those of the whole text.
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import shards as S
from staffline.llm.tokens import pieces, prefix_hashes, range_hashes, ranges, text_buffer

#: One in so many candidate places is no cut. Short chunks repeat far more often than long ones.
SKIP_ONE_IN = 8

ROLL_BYTES = 3

#: Chunks encoded in one call; the tokenizer's results take far more room than the ids.
ENCODE_AT_ONCE = 20_000

#: First bytes of characters that are never white space, but for "<", which may begin a special token.
_LEADS = np.zeros(256, bool)
_LEADS[0x21:0x7F] = True
_LEADS[[0xC3, *range(0xD0, 0xD4)]] = True
_LEADS[ord("<")] = False


@cache
def tokenizer(path: str):
    """The tokenizer of a file, without truncation and padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


@cache
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all tokens in a row, and where each token's begin."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    vocabulary = tokenizer(path).get_vocab(with_added_tokens=True)
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    return np.frombuffer(b"".join(tokens), np.uint8), np.append(0, np.cumsum([len(t) for t in tokens]))


def check_tokenizer(path: str) -> None:
    with open(path, encoding="utf-8") as file:
        made = json.load(file)
    first = made.get("pre_tokenizer") or {}
    if made["model"]["type"] != "BPE" or made.get("normalizer") or first.get("type") != "ByteLevel" or first.get("add_prefix_space") or not first.get("use_regex", True):
        raise ValueError("a byte-level BPE tokenizer without normalizer and leading space is needed")


def chunks(data: np.ndarray, offsets: np.ndarray, skip_one_in: int = SKIP_ONE_IN) -> np.ndarray:
    """Starts of the chunks, texts' starts included; empty texts add none."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > ROLL_BYTES + 1:
        prefix = prefix_hashes(data)
        at = np.flatnonzero(data[:-1] == 0x20)
        at = at[at >= ROLL_BYTES]
        rolled = range_hashes(prefix, at - ROLL_BYTES, at)
        at = at[(rolled >> np.uint64(20)) % np.uint64(skip_one_in) != 0]
        exact = _LEADS[data[at + 1]]
        cut[at[exact]] = True
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


def encode_texts(column: pa.Array | pa.ChunkedArray, path: str, skip_one_in: int = SKIP_ONE_IN) -> pa.Array:
    """Token ids of each text; a null text has none."""
    data, offsets = text_buffer(column)
    start = np.concatenate([np.zeros(0, np.int64), *(chunks(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], skip_one_in) + offsets[a] for a, b in pieces(offsets))])
    # Equal chunks are those of equal bytes; hashes alone could take two for one.
    spelt = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(np.append(start, len(data))), pa.py_buffer(data)]).dictionary_encode()
    back = spelt.indices.to_numpy()
    ids, size = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for k in range(0, len(spelt.dictionary), ENCODE_AT_ONCE):
        found = tokenizer(path).encode_batch_fast([x.decode() for x in spelt.dictionary.slice(k, ENCODE_AT_ONCE).to_pylist()], add_special_tokens=False)
        ids += [np.array(x.ids, np.int32) for x in found]
        size.append(np.array([len(x) for x in found], np.int64))
        ids = [np.concatenate(ids)]
    flat, size = ids[0], np.concatenate(size)
    at = np.append(0, np.cumsum(size))
    tokens = flat[ranges(at[back], size[back])] if len(back) else flat
    ends = np.append(0, np.cumsum(size[back] if len(back) else size))[np.searchsorted(start, offsets)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens, pa.int32()))


def decode_ids(column: pa.Array, path: str) -> pa.Array:
    """Texts of lists of ids; ids outside the vocabulary add nothing, and bytes that are no UTF-8 become U+FFFD."""
    letters, first = _token_bytes(path)
    ids = column.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
    ids = np.where((ids < 0) | (ids >= len(first) - 1), len(first) - 1, ids)
    size = np.append(np.diff(first), 0)[ids]
    data = letters[ranges(first[ids], size)] if len(ids) else np.zeros(0, np.uint8)
    count = pa.compute.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.append(0, np.cumsum(size))[np.append(0, np.cumsum(count))]
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
    try:
        return found.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([x.decode("utf-8", "replace") for x in found.to_pylist()], pa.string())


def encode(docs: DataFrame, tokenizer: str, skip_one_in: int = SKIP_ONE_IN) -> DataFrame:
    """doc_id and token_ids of every text of ``docs``, as the tokenizer gives them for the whole text.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can read.
    Special tokens that a text spells out count as such; none are added. A null or
    empty text has no tokens. Other columns are ignored.
    """
    check_tokenizer(tokenizer)

    def work(batch: pa.RecordBatch) -> pa.Table:
        return pa.table({"doc_id": batch["doc_id"], "token_ids": encode_texts(batch["text"], tokenizer, skip_one_in)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(S.batches(work, 8 << 20), "doc_id bigint, token_ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, token_ids and text: what the ids spell, special tokens included. Null ids give an empty text."""

    def work(batch: pa.RecordBatch) -> pa.Table:
        return pa.table({"doc_id": batch["doc_id"], "token_ids": batch["token_ids"], "text": decode_ids(batch["token_ids"], tokenizer)})

    return encoded.select("doc_id", "token_ids").mapInArrow(S.batches(work, 4 << 20), "doc_id bigint, token_ids array<int>, text string")


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    coded = decode(encode(spark.read.parquet(f"{source_dir}/documents.parquet"), default_tokenizer()), default_tokenizer())
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
