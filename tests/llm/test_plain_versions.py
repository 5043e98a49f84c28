"""Operators against plain versions of themselves, on empty tables and on very long texts; all rows are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from staffline.llm import bpe, chat, contamination, fingerprints, jaccard, language, recurrent, repeats, suffixes, urls

DOCS = "doc_id long, text string, lang string, source string"

#: Names that the operators use themselves.
CLASHES = ("shard", "bucket", "keys", "key", "n_chars", "scores", "host", "path", "rule", "ruled", "features", "grams", "a", "b", "split", "prompt", "item_id", "score")


def with_clashes(rows):
    return rows.withColumns({name: F.lit(7) for name in CLASHES})


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_languages_equal_those_of_plain_sums(spark):
    draw = np.random.default_rng(1)
    names = ["en", "fr", language.UNKNOWN]
    table = np.log(draw.dirichlet(np.full(language.TRIGRAMS, 0.5), 3) + 1e-6)
    texts = [None, "", "ab", "Some words", "d'autres mots, encore", "x" * 50, "Some words"]
    rows = [(i, texts[i % 7], [None, "en", "FR", "de"][i % 4], [None, "org", "net"][i % 3], [None, "a.org", "b.net", "c.org"][i * 5 % 4]) for i in range(60)]
    got = {r.key: r for r in language.identify(spark.createDataFrame(rows, "key long, text string, declared string, suffix string, host string"), names, table).collect()}

    def text_score(text):
        data = np.frombuffer((text or "").encode(), np.uint8)
        return table[:, language._trigrams(data)].sum(axis=1) / language.TRIGRAMS_PER_VOTE if len(data) > 2 else np.zeros(3)

    def shares(scores):
        weights = np.exp(scores - scores.max())
        return weights / weights.sum()

    scores = {r[0]: text_score(r[1]) for r in rows}
    groups = defaultdict(list)
    for key, _, declared, suffix, host in rows:
        for name in {("all",), ("declared", lower(declared)), ("suffix", suffix), ("host", suffix, host)}:
            groups[name].append(shares(scores[key]))
    top = (sum(groups["all",]) + 1) / (len(rows) + 3)
    smoothed = lambda name, above: (sum(groups[name]) + language.PRIOR_ROWS * above) / (len(groups[name]) + language.PRIOR_ROWS)
    for key, _, declared, suffix, host in rows:
        prior = smoothed(("suffix", suffix), top) if suffix else top
        prior = smoothed(("host", suffix, host), prior) if host else prior
        evidence = scores[key] + np.log(prior)
        if declared:
            usual = np.array([language.DECLARED_RIGHT if lower(declared).startswith(n) else (1 - language.DECLARED_RIGHT) / 3 for n in names])
            evidence += np.log(smoothed(("declared", lower(declared)), usual) / top)
        want = shares(evidence)
        assert got[key].language == names[want.argmax()] and math.isclose(got[key].posterior, want.max(), rel_tol=1e-9)


def test_benchmark_scores_equal_those_of_whole_documents(spark):
    draw = random.Random(5)
    items = [(i, " ".join(f"w{draw.randrange(300)}" for _ in range(draw.randint(6, 40)))) for i in range(12)]
    docs = [(0, None), (1, "")]
    for i in range(2, 80):
        words = draw.choice(items)[1].split()
        for _ in range(draw.randint(0, len(words) // 2)):
            at = draw.randrange(len(words))
            words[at : at + 1] = draw.choice([[], ["new"], [words[at], "more"]])
            words = words or ["none"]
        docs.append((i, " ".join([f"w{draw.randrange(300)}" for _ in range(30)] + words + [f"w{draw.randrange(300)}" for _ in range(30)]).title()))
    seeds = lambda words: {tuple(words[k : k + contamination.SEED_WORDS]) for k in range(len(words) - contamination.SEED_WORDS + 1)}
    want = {}
    for doc, text in docs:
        for item, wanted in items:
            words, wanted = lower(text).split(), wanted.split()
            code = {w: n for n, w in enumerate(dict.fromkeys(words + wanted))}
            if seeds(words) & seeds(wanted):
                score = contamination.align(np.array([code[w] for w in wanted]), np.array([code[w] for w in words]))[0]
                if score >= contamination.LEAST_SCORE:
                    want[doc, item] = score
    found = contamination.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.score for r in found.collect()} == pytest.approx(want) and len(want) > 40


def test_rules_equal_those_of_a_plain_search(spark):
    draw = random.Random(6)
    rules = [(draw.choice(["allow", "block"]), "/".join(x)) for x in {(draw.choice(["com", "a.com", "b.a.com", "net"]), draw.choice(["", "x", "x/", "xy"])) for _ in range(12)}]
    rows = [(i, draw.choice(["http://", "https://", "", "x://http://"]) + draw.choice(["a.com", "B.A.com", "aa.com", "com", "net", "c.NET", ""]) + draw.choice(["", "/", "/x", "/x/y", "/xy", "?/x", "#/x", "/X"])) for i in range(300)]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules=rules).collect()}
    for i, url in rows:
        rest = url.partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        host, best = lower(host), (None, None)
        for says, rule in sorted(rules, key=lambda r: len(r[1])):
            name, _, start = rule.partition("/")
            if ("." + host).endswith("." + name) and path.startswith("/" + start):
                best = says, rule
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, best[1]) and got[i].verdict == (best[0] or got[i].verdict)


def test_preferences_equal_those_of_a_plain_loop(spark):
    draw = random.Random(7)
    pairs = {}
    for pair in range(40):
        shared = [(draw.choice(["user", "assistant"]), f"turn {draw.randrange(9)}") for _ in range(draw.randrange(4))]
        pairs[pair] = [shared + [(draw.choice(["user", "assistant"]), "é" * draw.randrange(3)) for _ in range(draw.randrange(3))] for _ in range(2)]
    rows = [(pair, side == 0, n, *turn) for pair, sides in pairs.items() for side, turns in enumerate(sides) for n, turn in enumerate(turns)]
    made = with_clashes(spark.createDataFrame(rows, "pair_id long, preferred boolean, turn long, role string, text string"))
    got = {r.pair_id: r for r in chat.format_preferences(made).collect()}
    assert set(got) == {pair for pair, sides in pairs.items() if all(sides)}
    write = lambda turns: "".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in turns)
    for pair, row in got.items():
        a, b = pairs[pair]
        same = next((n for n, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        assert (row.prompt, row.chosen, row.rejected) == (write(a[:same]), write(a[same:]), write(b[same:]))
        for text, learn, turns in ((row.chosen, row.chosen_learn, a), (row.rejected, row.rejected_learn, b)):
            assert [text[s.begin : s.end] for s in learn] == [t + "<|end|>\n" for role, t in turns[same:] if role == "assistant"]


def test_a_text_of_two_megabytes(spark):
    draw = random.Random(8)
    words = [f"{draw.randrange(10**9)}" for _ in range(200_000)]
    item = " ".join(words[-30:])
    rows = [(1, " ".join(words), "en", "x"), (2, " ".join(words[:-1]) + " end", "en", "x"), (3, item, "en", "x"), (4, "y" * 2_000_000, "en", "x")]
    docs = with_clashes(spark.createDataFrame(rows, DOCS))
    of = lambda found, column: {r.doc_id: r[column] for r in found.select("doc_id", column).collect()}
    assert of(repeats.remove_repeats(docs), "n_removed") == {1: 0, 2: 199_999, 3: 30, 4: 0}
    assert of(suffixes.remove_shared_strings(docs), "n_removed") == {1: 0, 2: len(rows[0][1]) - len(words[-1]), 3: len(item), 4: 0}
    assert of(jaccard.similar_documents(docs), "component_id") == {1: 1, 2: 1, 3: 3, 4: 4}
    assert of(recurrent.score_documents(docs), "n_tokens") == {1: 200_001, 2: 200_001, 3: 31, 4: 2}
    assert of(fingerprints.fingerprint_edits(docs), "n_chars") == {i: len(text) for i, text, *_ in rows}
    assert set(of(language.identify_documents(docs), "language")) == {1, 2, 3, 4}
    path = bpe.default_tokenizer()
    assert of(bpe.decode(bpe.encode(docs, path), path), "text") == {i: text for i, text, *_ in rows}
    found = contamination.benchmark_matches(docs, spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert of(found, "score") == pytest.approx({1: 1.0, 2: 29 / 30, 3: 1.0})
