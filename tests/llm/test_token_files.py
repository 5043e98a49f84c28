"""Token files give back what the tokenizer makes of whole texts; all texts are made up for the test."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from staffline.llm import bpe, token_files


def test_files_hold_the_ids_of_whole_texts_in_order(spark, scratch):
    draw = random.Random(8)
    some = lambda n: " ".join(draw.choice(["Über", "don't", "12.5", "naïve,", "слово", "你好吗", "word.", "ещё,", "a_b", "x" * 30]) for _ in range(n))
    odd = ["and, and. and... and,, é, é; ×, ÷. —, I'll. it's, 's, a.b, <|endoftext|>, x., .x ,,", "a\x0bb\x0c c\r\nd", "x\x1cy\x85z　q\xa0", "Σ Σας ΣΑΣ", "a ́b", "<|endoftext|> x<|endoftext|>y", "\x00 İI", None, "", " \n", "same", some(400_000)]
    rows = [(7 * i - 20, t) for i, t in enumerate(odd + [some(draw.randint(1, 300)) for _ in range(60)])] + [(None, "no id"), (1000, "b"), (1000, "a"), (1000, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"part": F.lit("x"), "start": F.lit(1), "ids": F.lit(None).cast("string")}).repartition(4)
    path = token_files.default_tokenizer()
    token_files.write_token_files(docs, path, f"{scratch}/many", shard_ids=5000)
    found = token_files.read_token_files(spark, f"{scratch}/many").orderBy("start").collect()
    ids = [-(1 << 63) if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(-(1 << 63) if i is None else i for i, _ in rows)
    whole = lambda text: [*bpe.tokenizer(path).encode(text or "", add_special_tokens=False).ids, token_files.END]
    assert sorted((str(r.doc_id), r.token_ids) for r in found) == sorted((str(i), whole(t)) for i, t in rows)
    assert [r.start for r in found] == np.cumsum([0, *(len(r.token_ids) for r in found)])[:-1].tolist()
    checked = token_files.with_checksums(token_files.read_token_files(spark, f"{scratch}/many")).collect()
    assert sorted((r.start, r.n_tokens, r.ids_crc32) for r in checked) == [(r.start, len(r.token_ids), zlib.crc32(np.array(r.token_ids, "<u4").tobytes())) for r in found]
    token_files.write_token_files(docs.where("false"), path, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_grammars_give_back_any_part():
    draw = np.random.default_rng(2)
    for n in (1, 2, 50, 3000):
        ids = np.concatenate([np.tile(draw.integers(0, 4, 6), n // 12 + 1), draw.integers(0, 3, n), np.zeros(n, np.int64)])
        ends = np.unique(np.append(draw.integers(1, len(ids) + 1, 5), len(ids)))
        found, symbols = token_files.compress(ids, ends, 10, least=2)
        assert (found.expand() == ids).all()
        assert [len(found.expand(x)) for x in np.split(found.sequence, np.cumsum(symbols)[:-1])] == np.diff(ends, prepend=0).tolist()
        assert n < 50 or len(found.sequence) < len(ids) / 2
        for _ in range(20):
            a, b = np.sort(draw.integers(0, len(ids) + 1, 2))
            assert (found.read(a, b) == ids[a:b]).all()
        # Every rule is the sum of its two symbols.
        size = np.append(np.ones(10, np.int64), found.lengths)
        assert (size[found.left] + size[found.right] == found.lengths).all()


def test_words_known_from_earlier_texts_are_not_encoded_again(monkeypatch):
    monkeypatch.setattr(token_files, "KEPT_WORDS", 60)
    path, draw = token_files.default_tokenizer(), random.Random(3)
    coder = token_files.word_coder(path, token_files.END)
    assert token_files.word_coder(path, token_files.END) is coder
    encoded: list[bytes] = []
    encode = coder._encode
    monkeypatch.setattr(coder, "_encode", lambda words, small: encoded.extend(words) or encode(words, small))
    common = ["über", "the", "naïve", "ÿß", "Ÿ", "a÷b", "слово", "re.&&&", "e\u0301a"]
    for _ in range(30):
        texts = [" ".join([*common, *("".join(draw.choices("abcéöX", k=5)) for _ in range(8))]) for _ in range(3)]
        ids, ends = coder.encode(pa.array(texts))
        assert [x.tolist() for x in np.split(ids, ends[:-1])] == [[*bpe.tokenizer(path).encode(t, add_special_tokens=False).ids, token_files.END] for t in texts]
    # Rare words are forgotten now and then, common ones stay.
    assert len(coder.known) < 100 and all(encoded.count(w.encode()) <= 1 for w in common)


def test_grammars_end_where_symbols_do():
    ids = np.random.default_rng(4).integers(0, 9, 5000)
    found, _ = token_files.compress(ids, np.array([len(ids)]), token_files.NO_SYMBOL - 5, least=2)
    assert len(found.left) == 5 and (found.expand() == ids).all()
