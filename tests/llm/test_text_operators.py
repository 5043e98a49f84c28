"""Each operator against a plain version of itself, on small texts made up for the test.

The rows hold nulls, blanks, copies, repeated rows, a long text, and extra columns with
names that the operators use themselves.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staffline.llm import bpe, chat, components, contamination, fingerprints, jaccard, language, recurrent, repeats, shards, suffixes, tokens, urls

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    made = ["".join(draw.choice(["ka", "lo", "mi", "é", "ß", "tu"]) for _ in range(draw.randint(1, 4))) for _ in range(400)]
    text = lambda n: " ".join(draw.choice(made) for _ in range(n))
    passage, base = text(45), text(150)
    out = [None, "", " \n\t ", "one", "One two", "one", text(6000), base, base, base.replace(" ", "\n", 3), base + " end", "x " * 300, "x " * 90]
    for _ in range(25):
        out += [text(30) + " " + passage + "\n" + text(draw.randint(1, 60)), text(draw.randint(1, 80))]
        changed = base.split()
        changed[draw.randrange(150)] = "new"
        out.append(" ".join(changed))
    return [(3 * i - 20, x) for i, x in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    extra = spark.createDataFrame(rows, "doc_id long, text string")
    return extra.withColumns({"shard": F.lit("x"), "keys": F.lit(1), "region": F.lit(None).cast("string"), "block": F.lit(2.5)}).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_repeats_equal_those_of_a_set_of_windows(docs, rows, empty):
    seen, want = set(), {}
    for i, text in sorted(rows):
        words = WORDS.findall(text or "")
        gone = [False] * len(words)
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            if window in seen:
                gone[a : a + 20] = [True] * 20
            seen.add(window)
        want[i] = len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)
    for size in (1 << 20, 4000):  # one shard, and many
        got = repeats.remove_repeats(docs, layout=False, shard_bytes=size).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want
    laid_out = {r.doc_id: r for r in repeats.remove_repeats(docs, carry=["block"]).collect()}
    assert all(WORDS.findall(laid_out[i].text) == want[i][2].split(" ") * bool(want[i][2]) and laid_out[i].block == 2.5 for i in want)
    assert repeats.remove_repeats(empty).count() == 0


def test_repeated_rows_and_null_ids_keep_their_rows(spark):
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_removed) for r in repeats.remove_repeats(rows).collect()), key=str)
    assert got == [(1, 30), (1, 30), (None, 0), (None, 0)]
    assert suffixes.remove_shared_strings(rows).count() == jaccard.similar_documents(rows).count() == 4
    assert fingerprints.fingerprint_edits(rows).count() == recurrent.score_documents(rows).count() == 4


def test_suffix_array_orders_suffixes():
    draw = np.random.default_rng(3)
    for _ in range(100):
        text = draw.integers(97, 97 + draw.integers(1, 5), draw.integers(1, 90)).astype(np.uint8)
        found, raw = suffixes.suffix_array(text, 64).tolist(), text.tobytes()
        assert sorted(found) == list(range(len(raw)))
        assert [raw[i : i + 64] for i in found] == sorted(raw[i : i + 64] for i in range(len(raw)))


@pytest.mark.parametrize("common", [suffixes.COMMON_SEED, 3])
def test_shared_strings_equal_those_of_a_set(docs, rows, empty, common, monkeypatch):
    monkeypatch.setattr(suffixes, "COMMON_SEED", common)
    seen, want = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone, own = bytearray(len(data)), set()
        for a in range(len(data) - 49):
            own.add(data[a : a + 50])
            if data[a : a + 50] in seen:
                gone[a : a + 50] = b"\1" * 50
        seen |= own
        want[i] = len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(data, gone, strict=True) if not g)
    got = suffixes.remove_shared_strings(docs, shard_bytes=9000).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want
    assert suffixes.remove_shared_strings(empty).count() == 0


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 5000), (5, 80, 5000), (2, 60, 4)])
def test_groups_equal_those_of_all_pairs(docs, rows, words, percent, block):
    sets = {}
    for i, text in rows:
        found = WORDS.findall(lower(text))
        sets[i] = {tuple(found[a : a + words]) for a in range(max(1, len(found) - words + 1))} if found else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = jaccard.similar_documents(docs, words, percent, block, shard_bytes=9000).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_common_shingles_are_counted_over_all_documents(spark):
    # Made-up rows: eight documents share one phrase, seven another.
    texts = [f"often seen {'few have it' if i else 'alone'} own{i}" for i in range(jaccard.COMMON_IN)]
    dealt = shards.deal(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3)
    rows = jaccard._common_cells(dealt, 2, 3).collect()
    got = {int(c) | (r.bucket << 24) for r in rows for c in jaccard._unpack(r.cells)}
    often = jaccard.shingle_sets(pa.chunked_array([["often seen"]]), 2)[0]
    assert got == set(jaccard._cells(often, 3).tolist())


@pytest.mark.parametrize("shard_bytes", [1 << 20, 40_000, 8_000])
def test_each_pair_of_a_region_is_written_once(spark, shard_bytes):
    # Made-up rows: groups of ten near copies, which share most of their keys.
    draw = random.Random(6)
    base = [[f"w{draw.randrange(10**6)}" for _ in range(200)] for _ in range(12)]
    rows = [(10 * g + i, " ".join([*words[:i], "changed", *words[i + 1 :]])) for g, words in enumerate(base) for i in range(10)]
    found = jaccard._regions(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80, shard_bytes).where("partner is not null")
    # Some twenty keys each, but a few partners only.
    assert 108 <= found.count() == found.select("place", "partner").distinct().count() < 3 * 120


def test_seeds_spread_over_all_buckets(rows):
    table = pa.table({"text": [t for _, t in rows]})
    for seeds in (suffixes._Snippets(table, 50, 20).seeds()[0], repeats._Windows(table, 20, 8).seeds()[0]):
        sizes = np.histogram(seeds >> np.uint64(61), np.arange(9))[0]
        assert sizes.max() < 2 * sizes.mean()


def test_messages_are_bounded_by_keys():
    keys = np.sort(np.random.default_rng(3).integers(0, 1 << 64, 500, np.uint64))
    keys[-1] = np.uint64((1 << 64) - 1)
    for buckets in (1, 7, 100_000_000):
        sent = shards.messages(keys, keys, 4, buckets)
        numbers = np.array(sent["bucket"])
        assert len(sent) <= min(buckets, len(keys)) and numbers.max() == buckets - 1 and (np.diff(numbers) > 0).all()
        assert (shards.unpack(sent, "keys", np.uint64)[0] == keys).all() and (shards.unpack(sent, "extra", np.uint64)[0] == keys).all()
        assert (np.repeat(numbers, shards.unpack(sent, "keys", np.uint64)[1]) == [(int(k) >> 32) * buckets >> 32 for k in keys]).all()
    assert len(shards.messages(keys[:0], None, 4, 9)) == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_fingerprints_estimate_likeness(docs, rows, empty):
    texts = [(i, t or "") for i, t in sorted(rows)]
    sets = lambda t: {tuple(t.split()[a : a + 5]) for a in range(max(1, len(t.split()) - 4))} if t.split() else set()
    alike = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect()}
    for k, (i, text) in enumerate(texts):
        other, cut = texts[(k + 1) % len(texts)][1], len(text) // 4
        edited = text[: len(text) - cut] + other[:cut]
        assert (got[i].n_chars, got[i].edited) == (len(text), edited)
        assert abs(got[i].near_edited - alike(sets(text), sets(edited))) < 0.25
        assert abs(got[i].near_next - alike(sets(text), sets(other))) < 0.25
    prints = {}
    assert all(prints.setdefault(t, got[i].fingerprint) == got[i].fingerprint for i, t in texts)
    assert fingerprints.fingerprint_edits(empty).count() == 0


def test_encoding_equals_that_of_whole_texts(spark, docs, rows, empty):
    path = bpe.default_tokenizer()
    odd = ["a  <|endoftext|> b", " <|endoftext|>x", "don't 's  'll 12 3...  !", "\x00   　 b", "tab\t\tx \r\n y", "你好 \U0001f600 ok"]
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(more, path), path).collect()}
    plain = bpe.tokenizer(path)
    for i, text in [*rows, *((1000 + i, t) for i, t in enumerate(odd))]:
        assert got[i].token_ids == plain.encode(text or "", add_special_tokens=False).ids
        assert got[i].text == plain.decode(got[i].token_ids, skip_special_tokens=False) == (text or "")
    assert bpe.encode(empty, path).count() == 0


def test_words_of_equal_hash_keep_their_own_tokens():
    # Two made-up words that every polynomial hash of 64 bits takes for one.
    word = "a"
    for _ in range(11):
        word += word.translate({97: 98, 98: 97})
    texts = [word, word.translate({97: 98, 98: 97})]
    path = bpe.default_tokenizer()
    assert bpe.encode_texts(pa.array(texts), path).to_pylist() == [bpe.tokenizer(path).encode(t).ids for t in texts]


def test_edited_benchmark_items_are_found(spark, docs):
    draw = random.Random(2)
    items = [(i, " ".join(f"w{draw.randrange(10**6)}" for _ in range(30))) for i in range(20)]
    leaks = []
    for i, text in items:
        words = text.split()
        words[draw.randrange(30)], words[draw.randrange(30)] = "changed", ""
        leaks.append((5000 + i, "Before it. " * 30 + " ".join(words).upper() + " after" * 30))
    benchmark = spark.createDataFrame([*items, (None, None), (99, "")], "item_id long, text string")
    found = contamination.benchmark_matches(docs.select("doc_id", "text").union(spark.createDataFrame(leaks, "doc_id long, text string")), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(5000 + i, i) for i, _ in items}
    assert contamination.benchmark_matches(docs, benchmark.where("false")).count() == 0


def test_edited_copies_are_found_beside_a_full_one(spark):
    words = [f"w{i}" for i in range(30)]
    edited = " ".join("changed" if i % 5 == 4 else w for i, w in enumerate(words))
    docs = spark.createDataFrame([(0, " ".join(words)), *((i, edited) for i in range(1, 6)), (6, "w0 w1 w2 and others")], "doc_id long, text string")
    found = contamination.benchmark_matches(docs, spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")).collect()
    assert {r.doc_id: round(r.score, 2) for r in found} == {0: 1.0} | dict.fromkeys(range(1, 6), 0.72)


def test_no_alignment_exceeds_its_bound():
    draw = np.random.default_rng(3)
    size, length = draw.integers(1, 12, 50), draw.integers(1, 24, 50)
    first, start = np.append(0, np.cumsum(size)), np.append(0, np.cumsum(length))
    items = contamination.Items(np.arange(50), draw.integers(0, 9, first[-1]).astype(np.uint64), first)
    words = draw.integers(0, 9, start[-1]).astype(np.uint64)
    bounds = contamination.score_bounds(items, words, np.arange(50), start[:-1], start[1:])
    scores = [contamination.align(items.words[first[i] : first[i + 1]], words[start[i] : start[i + 1]])[0] for i in range(50)]
    assert (bounds >= scores).all()


def test_alignment_score_equals_the_full_table():
    draw = random.Random(1)
    for _ in range(200):
        a, b = ([draw.randrange(5) for _ in range(draw.randint(1, n))] for n in (12, 24))
        table, best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)], 0
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                table[i][j] = max(0, table[i - 1][j - 1] + (2 if a[i - 1] == b[j - 1] else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
                best = max(best, table[i][j])
        assert math.isclose(contamination.align(np.array(a), np.array(b))[0], best / (2 * len(a)))


def test_scores_beat_the_baseline_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    got = {r.doc_id: r for r in recurrent.score_documents(docs).collect()}
    tokens = {r.doc_id: [*WORDS.findall(lower(r.text)), None] for r in docs.collect()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    counts = Counter(w for i, words in tokens.items() if not held[i] for w in words)
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (held[i], len(words), sum(w in counts for w in words), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
    kept = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in kept) > sum(r.base_score for r in kept)


def test_gradients_equal_differences():
    draw = np.random.default_rng(0)
    weights = [w.astype(np.float64) for w in recurrent.initial_weights()]
    before, target = draw.integers(0, recurrent.CLASSES, (2, 5, 3))
    args = before, target, draw.random((5, 3)) < 0.2, draw.standard_normal((3, recurrent.HIDDEN))
    found = recurrent.gradients(weights, *args)[0]
    for w, g in zip(weights, found, strict=True):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        losses = []
        for step in (1e-5, -2e-5):
            w[at] += step
            losses.append(recurrent.gradients(weights, *args)[2])
        w[at] += 1e-5
        assert math.isclose((losses[0] - losses[1]) / 2e-5, g[at], rel_tol=1e-4)


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    names, table = language.train_text_model(docs.where("doc_id % 2 = 0"))
    none = F.lit(None).cast("string")
    rest = docs.where("doc_id % 2 = 1 and n_chars > 100").select(F.col("doc_id").alias("key"), "text", none.alias("declared"), none.alias("suffix"), none.alias("host"))
    found = language.identify(rest, names, table).join(docs.withColumnRenamed("doc_id", "key"), "key")
    right = found.agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_url_rules_and_model(spark):
    pages = [(1, "http://A.Com/x"), (2, "http://example.com/en/?q"), (3, "https://www.example.com/en/1"), (4, "http://b.net/fr/2#t"), (5, None), (6, "no address"), (7, "http://b.net/fr"), (8, "http://com/"), (9, "http://telecom/")]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string")).collect()}
    assert {i: got[i].rule for i in got} == {1: "com/", 2: "example.com/en/", 3: "www.example.com/en/", 4: "net/fr/", 5: None, 6: None, 7: None, 8: "com/", 9: None}
    assert (got[1].host, got[1].path, got[7].path, got[5].host, got[5].path) == ("a.com", "/x", "/fr", "", "")
    assert [got[i].verdict for i in (1, 2, 3, 4)] == ["allow", "block", "allow", "block"]
    assert all(r.verdict in ("allow", "block") for r in got.values())
    labels = spark.createDataFrame([(f"http://{'casino' if i % 2 else 'school'}{i}.org/{i}", "block" if i % 2 else "allow") for i in range(60)], "url string, verdict string")
    new = spark.createDataFrame([(1, "http://casino999.org/a"), (2, "http://school999.org/a")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in urls.judge_urls(new, labels).collect()} == {1: "block", 2: "allow"}


def test_preferences_share_their_prompt(spark):
    # Turns made up for the test.
    turns = [(1, side, 0, "user", "Hi") for side in (True, False)] + [(1, True, 1, "assistant", "Hello"), (1, False, 1, "assistant", None), (1, False, 2, "user", "?"), (2, True, 0, "user", "alone"), (None, True, 0, "user", "x")]
    got = chat.format_preferences(spark.createDataFrame(turns, "pair_id long, preferred boolean, turn long, role string, text string")).collect()
    assert len(got) == 1 and got[0].prompt == "<|user|>\nHi<|end|>\n" and got[0].prompt_turns == 1
    assert [got[0].chosen[s.begin : s.end] for s in got[0].chosen_learn] == ["Hello<|end|>\n"]
    assert got[0].rejected.endswith("<|user|>\n?<|end|>\n") and len(got[0].rejected_learn) == 1


def test_common_shingles_are_stored_before_keys_are_sent(spark, monkeypatch):
    stored, written = [], jaccard.S.written
    monkeypatch.setattr(jaccard.S, "written", lambda rows: stored.append(rows.columns) or written(rows))
    docs = spark.createDataFrame([(1, "a b c d e f g"), (2, "a b c d e f g"), (3, "x y z")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard.similar_documents(docs).collect()} == {1: 1, 2: 1, 3: 3}
    assert "cells" in stored[0]


def test_hashing_long_texts_takes_little_more_than_the_hashes():
    values = np.arange(3 << 20, dtype=np.uint64)
    tracemalloc.start()
    found = tokens.run_hashes(values, 20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < found.nbytes + (8 << 20)
    for at in (0, tokens.PIECE_RUNS - 1, tokens.PIECE_RUNS, len(found) - 1):
        assert found[at] == tokens.run_hashes(values[at : at + 20], 20)[0]
