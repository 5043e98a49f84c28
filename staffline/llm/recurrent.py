"""Log-probability of whole documents under a gated recurrent language model.

Words fall into classes: the most frequent ones are classes of their own, the others
go by their ending. A gated recurrent network predicts the next word's class, and the
word within its class follows from corpus counts, so the softmax stays small at any
vocabulary size. Counts cover all training text and stay distributed. The network
trains in numpy by truncated backpropagation inside Spark tasks, which start each
round from the average of the last one's weights; the rounds together see every
training document once. State passes from window to window through a whole document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import shards as S
from staffline.llm.tokens import Words, pieces, prefix_hashes, range_hashes, text_buffer

FORMS = 1024

#: Bytes at a word's end that decide its class.
ENDING = 3

CLASSES, OWN_CLASS, HIDDEN = 128, 32, 24

WINDOW, LANES, RATE = 16, 512, 0.006

#: Sixteenths of the training documents that each round learns from.
ROUNDS = (1, 3, 12)

#: Hash and ending of the token that ends each text; no word has either length.
END = np.uint64(0x5851F42D4C957F2D)

Weights = list[np.ndarray]


def is_held_out(ids: list[int | None], folds: int = 5, fold: int = 1) -> np.ndarray:
    """Documents kept from training: by the checksum of the id; a null id is never among them."""
    return np.array([i is not None and zlib.crc32(str(i).encode()) % folds == fold for i in ids], bool)


def tokens(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and form of every token, ends included, and where each text's begin."""
    data, offsets = text_buffer(column)
    hashes, forms, count = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in pieces(offsets):
        part = data[offsets[a] : offsets[b]]
        words = Words(part, offsets[a : b + 1] - offsets[a])
        prefix = prefix_hashes(part, lower=True)
        last = words.first[1:]
        hashes.append(np.insert(range_hashes(prefix, words.start, words.end), last, END))
        ending = range_hashes(prefix, np.maximum(words.start, words.end - ENDING), words.end) >> np.uint64(40)
        forms.append(np.insert((ending % np.uint64(FORMS - 1)).astype(np.int64), last, FORMS - 1))
        count.append(np.diff(words.first) + 1)
    return np.concatenate(hashes), np.concatenate(forms), np.append(0, np.cumsum(np.concatenate(count)))


@dataclass
class Vocabulary:
    """Training tokens and distinct words, words that are a class each, and the class and mass of all others."""

    total: int
    distinct: int
    own: np.ndarray
    form_class: np.ndarray
    mass: np.ndarray

    def classes(self, hashes: np.ndarray, forms: np.ndarray) -> np.ndarray:
        out = self.form_class[forms]
        if len(self.own):
            at = np.minimum(np.searchsorted(self.own, hashes), len(self.own) - 1)
            out = np.where(self.own[at] == hashes, at, out)
        return out


def initial_weights() -> Weights:
    draw = np.random.default_rng(7)
    shapes = ((CLASSES, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (HIDDEN, CLASSES), (1, CLASSES))
    return [(draw.standard_normal(s) * 0.1).astype(np.float32) for s in shapes]


def _flat(weights: Weights) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights])


def _shaped(flat: np.ndarray) -> Weights:
    out, at = [], 0
    for w in initial_weights():
        out.append(flat[at : at + w.size].reshape(w.shape).astype(np.float32))
        at += w.size
    return out


def _step(inputs: np.ndarray, state: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of the gated unit: new state, both gates, the candidate, and the candidate's recurrent part."""
    carried = state @ recurrent
    gates = 1 / (1 + np.exp(-(inputs[:, : 2 * HIDDEN] + carried[:, : 2 * HIDDEN])))
    keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    inner = carried[:, 2 * HIDDEN :]
    candidate = np.tanh(inputs[:, 2 * HIDDEN :] + reset * inner)
    return candidate + keep * (state - candidate), keep, reset, candidate, inner


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def gradients(weights: Weights, before: np.ndarray, target: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> tuple[Weights, np.ndarray, float]:
    """Gradient over one window (steps x lanes), the state after it, and the loss a token. fresh: where a text begins."""
    embed, recurrent, output, bias = weights
    seen = []
    for t in range(len(before)):
        state = np.where(fresh[t][:, None], np.float32(0), state)
        new, *rest = _step(embed[before[t]], state, recurrent)
        seen.append((state, new, *rest))
        state = new
    states = np.concatenate([x[1] for x in seen])
    logs = _log_softmax(states @ output + bias)
    n, wanted = len(logs), target.ravel()
    loss = -float(logs[np.arange(n), wanted].mean())
    delta = np.exp(logs)
    delta[np.arange(n), wanted] -= 1
    delta /= n
    d_output, d_bias = states.T @ delta, delta.sum(axis=0, keepdims=True)
    d_states = (delta @ output.T).reshape(len(before), -1, HIDDEN)
    d_embed, d_recurrent = np.zeros_like(embed), np.zeros_like(recurrent)
    later = np.zeros_like(state)
    d_inputs = []
    for t in range(len(before) - 1, -1, -1):
        old, _, keep, reset, candidate, inner = seen[t]
        d = d_states[t] + later
        d_candidate = d * (1 - keep) * (1 - candidate * candidate)
        d_keep = d * (old - candidate) * keep * (1 - keep)
        d_reset = d_candidate * inner * reset * (1 - reset)
        carried = np.concatenate([d_keep, d_reset, d_candidate * reset], axis=1)
        d_recurrent += old.T @ carried
        later = (d * keep + carried @ recurrent.T) * ~fresh[t][:, None]
        d_inputs.append(np.concatenate([d_keep, d_reset, d_candidate], axis=1))
    chosen = np.zeros((before.size, CLASSES), np.float32)
    chosen[np.arange(before.size), before[::-1].ravel()] = 1
    d_embed += chosen.T @ np.concatenate(d_inputs)
    return [d_embed, d_recurrent, d_output, d_bias], state, loss


def learn(weights: Weights, streams: Iterator[np.ndarray], end: int) -> tuple[Weights, int]:
    """Adam over streams of classes, cut into lanes; how many tokens were seen comes with the weights."""
    weights = [w.copy() for w in weights]
    first, second, steps, seen = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0, 0
    for stream in streams:
        lanes = max(1, min(LANES, len(stream) // WINDOW))
        length = len(stream) // lanes
        if not length:
            continue
        before = np.append(end, stream[:-1])[: lanes * length].reshape(lanes, length).T
        target = stream[: lanes * length].reshape(lanes, length).T
        state = np.zeros((lanes, HIDDEN), np.float32)
        for t in range(0, length, WINDOW):
            use = slice(t, t + WINDOW)
            found, state, _ = gradients(weights, before[use], target[use], before[use] == end, state)
            steps += 1
            for w, g, m, v in zip(weights, found, first, second, strict=True):
                np.clip(g, -1, 1, out=g)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= RATE * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.99**steps)) + 1e-8)
        seen += lanes * length
    return weights, seen


def class_scores(weights: Weights, classes: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    """Log-probability of each text's classes; all texts advance together, the longest first."""
    embed, recurrent, output, bias = weights
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, size = first[:-1][order], size[order]
    state, before = np.zeros((len(order), HIDDEN), np.float32), np.full(len(order), end)
    out = np.zeros(len(order))
    for t in range(0, int(size.max(initial=0)), WINDOW):
        states, wanted, rows = [], [], []
        for step in range(t, t + WINDOW):
            live = int(np.searchsorted(-size, -step, "left"))
            if not live:
                break
            state = _step(embed[before[:live]], state[:live], recurrent)[0]
            before = classes[begin[:live] + step]
            states.append(state)
            wanted.append(before)
            rows.append(np.arange(live))
        logs = _log_softmax(np.concatenate(states) @ output + bias)
        np.add.at(out, np.concatenate(rows), logs[np.arange(len(logs)), np.concatenate(wanted)])
    back = np.empty_like(out)
    back[order] = out
    return back


def _count(dealt: DataFrame, buckets: int) -> DataFrame:
    """Training counts of each shard's words, in the order sent, and each bucket's totals."""

    def ask(table: pa.Table) -> pa.Table:
        hashes, forms, first = tokens(table["text"])
        learnt = np.repeat(~is_held_out(table["doc_id"].to_pylist()), np.diff(first))
        keys, at, back = np.unique(hashes, return_index=True, return_inverse=True)
        count = np.bincount(back, learnt, len(keys)).astype(np.int64)
        return S.messages(keys, count * FORMS + forms[at], S.shard_of(table), buckets)

    def total(table: pa.Table) -> pa.Table:
        keys, n = S.unpack(table, "keys", np.uint64)
        sent, _ = S.unpack(table, "extra", np.int64)
        words, at, back = np.unique(keys, return_index=True, return_inverse=True)
        count, form = np.bincount(back, sent // FORMS, len(words)).astype(np.int64), sent[at] % FORMS
        known = count > 0
        top = np.argsort(-count, kind="stable")[:OWN_CLASS]
        rows = len(table)
        return pa.table(
            {
                "shard": table["shard"],
                "bucket": table["bucket"],
                "counts": pa.array([x.tobytes() for x in np.split(count[back], np.cumsum(n)[:-1])], pa.binary()),
                "tokens": pa.array([int(count.sum())] + [None] * (rows - 1), pa.int64()),
                "words": pa.array([int(known.sum())] + [None] * (rows - 1), pa.int64()),
                "mass": pa.array([np.bincount(form[known], count[known] + 0.5, FORMS).tolist()] + [None] * (rows - 1), pa.list_(pa.float64())),
                "top": pa.array([[{"word": w, "form": f, "n": c} for w, f, c in zip(words[top].view(np.int64).tolist(), form[top].tolist(), count[top].tolist(), strict=True) if c]] + [None] * (rows - 1), pa.list_(pa.struct([("word", pa.int64()), ("form", pa.int64()), ("n", pa.int64())]))),
            }
        )

    return S.by_bucket(S.by_shard(dealt, ask, S.MESSAGE), total, "shard int, bucket int, counts binary, tokens bigint, words bigint, mass array<double>, top array<struct<word:bigint,form:bigint,n:bigint>>")


def _vocabulary(counts: DataFrame) -> Vocabulary:
    total = counts.agg(F.sum("tokens"), F.sum("words")).first()
    mass = np.zeros(FORMS)
    for row in counts.select(F.posexplode("mass").alias("form", "mass")).groupBy("form").agg(F.sum("mass").alias("mass")).collect():
        mass[row.form] = row.mass
    top = counts.select(F.explode("top").alias("t")).select("t.*").orderBy(F.desc("n"), "word").limit(OWN_CLASS).collect()
    for row in top:
        mass[row.form] -= row.n + 0.5
    own = np.sort(np.array([row.word for row in top], np.int64).view(np.uint64))
    ranked = np.argsort(-mass, kind="stable")
    form_class = np.full(FORMS, CLASSES - 1)
    free = CLASSES - 1 - len(own)
    form_class[ranked[:free]] = len(own) + np.arange(free)
    # A slot for unknown words, as large as a word seen half a time, keeps every class open.
    return Vocabulary(total[0] or 0, total[1] or 0, own, form_class, np.bincount(form_class, np.maximum(mass, 0), CLASSES) + 0.5)


def _train(docs: DataFrame, vocabulary: Vocabulary) -> Weights:
    weights = initial_weights()
    end = int(vocabulary.classes(np.array([END]), np.array([FORMS - 1]))[0])
    turn, low = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(sum(ROUNDS))), 0
    kept = docs.where(F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1, F.lit(True)))
    for size in ROUNDS:

        def work(batches: Iterator[pa.RecordBatch], start: Weights = weights) -> Iterator[pa.RecordBatch]:
            streams = (vocabulary.classes(*tokens(batch["text"])[:2]) for batch in batches if batch.num_rows)
            new, seen = learn(start, streams, end)
            if seen:
                yield pa.record_batch({"weights": pa.array([_flat(new).astype(float).tolist()], pa.list_(pa.float64())), "seen": pa.array([seen], pa.int64())})

        found = kept.where((turn >= low) & (turn < low + size)).select("text").mapInArrow(work, "weights array<double>, seen bigint")
        mean = found.select("seen", F.posexplode("weights").alias("at", "w")).groupBy("at").agg((F.sum(F.col("w") * F.col("seen")) / F.sum("seen")).alias("w")).orderBy("at").collect()
        weights = _shaped(np.array([r.w for r in mean])) if mean else weights
        low += size
    return weights


def score_documents(docs: DataFrame, shard_bytes: int = S.SHARD_BYTES) -> DataFrame:
    """Log10-probability of each whole text under the recurrent model, beside a unigram baseline.

    ``docs`` needs doc_id and text; other columns are ignored. A fifth of the documents,
    by the checksum of their id, is held out of training. Tokens are words with A-Z
    lower-cased, and one end for each text; a null text is an end only. Returns a row for
    each input row: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score and score.
    """
    count = S.shard_count(docs, shard_bytes)
    dealt = S.deal(docs, count)
    counts = _count(dealt, count).checkpoint()
    vocabulary = _vocabulary(counts)
    weights = _train(dealt, vocabulary)
    end = int(vocabulary.classes(np.array([END]), np.array([FORMS - 1]))[0])

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, forms, first = tokens(table["text"])
        seen = S.unpack(answers.sort_by("bucket"), "counts", np.int64)[0][np.unique(hashes, return_inverse=True)[1]]
        classes = vocabulary.classes(hashes, forms)
        base = np.log10((seen + 0.5) / (vocabulary.total + 0.5 * (vocabulary.distinct + 1)))
        within = np.where(classes < len(vocabulary.own), 0.0, np.log10((seen + 0.5) / vocabulary.mass[classes]))
        known = np.append(0, np.cumsum(seen > 0))
        by_class = class_scores(weights, classes, first, end) / np.log(10)
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "held_out": pa.array(is_held_out(table["doc_id"].to_pylist())),
                "n_tokens": pa.array(np.diff(first), pa.int64()),
                "n_known": pa.array(np.diff(known[first]), pa.int64()),
                "train_tokens": pa.array(np.full(len(table), vocabulary.total), pa.int64()),
                "base_score": pa.array(np.add.reduceat(base, first[:-1])),
                "score": pa.array(by_class + np.add.reduceat(within, first[:-1])),
            }
        )

    return S.with_answers(dealt, counts.select("shard", "bucket", "counts"), score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How probable each document is to a language model trained on four fifths of them."""
    return score_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
