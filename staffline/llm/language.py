"""Language of pages and documents from several kinds of evidence.

Text, declared markup language, address suffix and host each say something about a
language. Their log-likelihoods add up to a posterior. The text model counts hashed
byte trigrams by language over all labelled documents; the other evidence comes from
grouped counts of a first pass by text alone. A host's prior leans on its suffix's,
and that on the whole table's, the more the fewer pages it has.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import shards as S
from staffline.llm.tokens import pieces, text_buffer

TRIGRAMS = 1 << 13

#: What text in no known language is called.
UNKNOWN = "und"

#: Weight of a level's prior in that of the level below, in rows.
PRIOR_ROWS = 5.0

#: Trigrams of one text are not independent; so many count as one.
TRIGRAMS_PER_VOTE = 4.0

#: How often declared markup is taken to be right before any page was seen.
DECLARED_RIGHT = 0.8

SCORES = "key bigint, declared string, suffix string, host string, scores array<double>"


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Hashed trigrams of letters; digits, marks and white space are one separator."""
    letter = _LETTER[data].astype(np.int64)
    return (letter[:-2] * 961 + letter[1:-1] * 31 * 5 + letter[2:] * 7919 + letter[:-2] * letter[2:]) % TRIGRAMS


_LETTER = np.arange(256)
_LETTER[65:91] += 32
_LETTER[[b for b in range(128) if not chr(b).isalpha()]] = 0


def train_text_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and for each the log-probability of every hashed trigram, from all rows with text and lang.

    The last row of the table belongs to UNKNOWN, where all trigrams are alike.
    """

    def count(batch: pa.RecordBatch) -> pa.Table:
        data, offsets = text_buffer(batch["text"])
        found = batch["lang"].dictionary_encode()
        codes, names = found.indices.to_numpy(), found.dictionary.to_pylist()
        total = np.zeros((len(names), TRIGRAMS), np.int64)
        for a, b in pieces(offsets):
            part = data[offsets[a] : offsets[b]]
            if len(part) > 2:
                own = np.repeat(codes[a:b], np.diff(offsets[a : b + 1]))[:-2]
                total += np.bincount(own * TRIGRAMS + _trigrams(part), minlength=total.size).reshape(total.shape)
        return pa.table({"lang": names, "counts": pa.array(total.tolist(), pa.list_(pa.int64()))}, schema=pa.schema([("lang", pa.string()), ("counts", pa.list_(pa.int64()))]))

    rows = docs.select(F.col("text").cast("string").alias("text"), F.lower("lang").alias("lang")).where("text is not null and lang is not null")
    counts = rows.mapInArrow(S.batches(count), "lang string, counts array<bigint>").select("lang", F.posexplode("counts").alias("i", "n")).where("n > 0")
    found = counts.groupBy("lang", "i").agg(F.sum("n").alias("n")).groupBy("lang").agg(F.collect_list(F.struct("i", "n")).alias("counts")).orderBy("lang").collect()
    table = np.full((len(found) + 1, TRIGRAMS), 0.5)
    for k, row in enumerate(found):
        table[k, [x.i for x in row.counts]] += [x.n for x in row.counts]
    return [row.lang for row in found] + [UNKNOWN], np.log(table / table.sum(axis=1, keepdims=True))


def text_scores(rows: DataFrame, table: np.ndarray) -> DataFrame:
    """For rows with a text: each language's log-likelihood in the text's place; all 0 without text."""

    def score(batch: pa.RecordBatch) -> pa.Table:
        data, offsets = text_buffer(batch["text"])
        out = np.zeros((batch.num_rows, len(table)))
        for a, b in pieces(offsets):
            part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            if len(part) > 2:
                found = _trigrams(part)
                for k, row in enumerate(table):
                    total = np.append(0.0, np.cumsum(row[found]))
                    out[a:b, k] = total[np.maximum(np.minimum(own[1:] - 2, len(found)), np.minimum(own[:-1], len(found)))] - total[np.minimum(own[:-1], len(found))]
        return pa.table({name: batch[name] for name in ("key", "declared", "suffix", "host")} | {"scores": pa.array((out / TRIGRAMS_PER_VOTE).tolist(), pa.list_(pa.float64()))})

    return rows.select("key", "declared", "suffix", "host", "text").mapInArrow(S.batches(score), SCORES)


def _posterior(scores: Column) -> Column:
    """Probabilities from log-likelihoods."""
    weights = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    return F.transform(weights, lambda x: x / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def _smoothed(sums: list[Column], total: Column, above: Column) -> Column:
    return F.array(*((s + PRIOR_ROWS * above[k]) / (total + PRIOR_ROWS) for k, s in enumerate(sums)))


def identify(rows: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """Language and posterior of rows (key, text, declared, suffix, host).

    A null in declared, suffix or host adds no evidence of its kind; a row without any
    evidence gets the whole table's most common language. Returns key, language (UNKNOWN for
    text unlike any known language), posterior and text_language, which is UNKNOWN
    for a text of fewer than three bytes too.
    """
    count = len(languages)
    scored = rows.select("key", F.lower("declared").alias("declared"), "suffix", "host", "text")
    found = text_scores(scored, table).withColumn("votes", _posterior(F.col("scores"))).checkpoint()
    votes = [F.sum(F.col("votes")[k]) for k in range(count)]
    whole = found.agg(F.count("*").alias("n"), *(v.alias(f"v{k}") for k, v in enumerate(votes))).first()
    n = whole["n"] or 0
    top = F.array(*(F.lit(float(((whole[f"v{k}"] or 0.0) + 1.0) / (n + count))) for k in range(count)))
    own = [F.col(f"v{k}") for k in range(count)]
    sums = [v.alias(f"v{k}") for k, v in enumerate(votes)]
    suffixes = found.where("suffix is not null").groupBy("suffix").agg(F.count("*").alias("n"), *sums).select("suffix", _smoothed(own, F.col("n"), top).alias("suffix_prior"))
    hosts = found.where("host is not null").groupBy("suffix", "host").agg(F.count("*").alias("n"), *sums).join(suffixes, "suffix", "left")
    hosts = hosts.select(F.col("suffix").alias("of"), F.col("host").alias("name"), _smoothed(own, F.col("n"), F.coalesce("suffix_prior", top)).alias("host_prior"))
    markup = found.where("declared is not null").groupBy("declared").agg(F.count("*").alias("n"), *sums)
    usual = F.array(*(F.when(F.col("declared").startswith(name), DECLARED_RIGHT).otherwise((1 - DECLARED_RIGHT) / count) for name in languages))
    # P(declared | language), up to a factor: how a declaration's pages are spread, over how all pages are.
    markup = markup.select("declared", _smoothed(own, F.col("n"), usual).alias("spread")).select("declared", F.zip_with("spread", top, lambda a, b: F.log(a / b)).alias("markup"))
    joined = found.join(hosts, F.col("suffix").eqNullSafe(F.col("of")) & (F.col("host") == F.col("name")), "left").join(suffixes, "suffix", "left").join(markup, "declared", "left")
    prior = F.transform(F.coalesce("host_prior", "suffix_prior", top), lambda x: F.log(x))
    evidence = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), [F.col("scores"), prior, F.coalesce("markup", F.array(*[F.lit(0.0)] * count))])
    best = joined.withColumn("posteriors", _posterior(evidence))
    names = F.array(*map(F.lit, languages))

    def pick(values: Column) -> Column:
        return F.element_at(names, F.array_position(values, F.array_max(values)).cast("int"))

    by_text = F.when(F.array_max("scores") == 0, UNKNOWN).otherwise(pick(F.col("scores")))

    return best.select("key", pick(F.col("posteriors")).alias("language"), F.array_max("posteriors").alias("posterior"), by_text.alias("text_language"))


def identify_pages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Language of web pages (page_id, url, html), with a text model learnt from ``docs`` (text, lang).

    Text is what stands outside tags, scripts and styles; the declared language is the
    html element's lang attribute. Returns for each input row page_id, language,
    posterior, text_language and declared.
    """
    html = F.col("html").cast("string")
    host = F.lower(F.regexp_extract("url", r"://([^/?#:]+)", 1))
    plain = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->", " "), r"<[^>]*>|&\w+;", " ")
    declared = F.lower(F.regexp_extract(html, r"""(?i)<html[^>]*\blang\s*=\s*["']?([a-zA-Z]+)""", 1))
    rows = pages.select(F.col("page_id").cast("long").alias("key"), plain.alias("text"), F.nullif(declared, F.lit("")).alias("declared"), F.nullif(F.regexp_extract(host, r"([^.]+)$", 1), F.lit("")).alias("suffix"), F.nullif(host, F.lit("")).alias("host"))
    found = identify(rows, *train_text_model(docs))
    return found.withColumnRenamed("key", "page_id")


def identify_documents(docs: DataFrame) -> DataFrame:
    """Language of documents (doc_id, text, lang, source): lang is what they declare, source their host.

    Returns doc_id, language, posterior and
    text_language for each input row.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("key"), F.col("text").cast("string").alias("text"), F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))
    return identify(rows, *train_text_model(docs)).withColumnRenamed("key", "doc_id")


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every page, from its text, markup, address and host."""
    return identify_pages(spark.read.parquet(f"{source_dir}/pages.parquet"), spark.read.parquet(f"{source_dir}/documents.parquet"))
