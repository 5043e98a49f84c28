"""Verdicts on web addresses: rules first, and a logistic regression for the rest."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict and rule: a host with its subdomains, and how the path begins.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))

#: Addresses that the model learns from at most, in the order of their hashes.
TRAINING_ROWS = 5000

GRAM, FEATURES = 3, 1 << 14


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """What follows the first ``://``, A-Z of the host lower-cased; both empty for other addresses."""
    after = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, after, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, after, 2), F.lit(""))


def longest_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits columns host and path, and its verdict; null if none fits."""
    rule = verdict = F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, rest = text.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _grams(column: str) -> Column:
    """Character n-grams of ^text$, marked with where they come from."""
    text = F.concat(F.lit("^"), column, F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text) - GRAM + 1))
    return F.transform(starts, lambda i: F.concat(F.lit(column[0]), text.substr(i, F.lit(GRAM))))


def judge_urls(pages: DataFrame, labelled: DataFrame | None = None, rules: Sequence[tuple[str, str]] = RULES, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Whether to allow or block each page's address.

    ``pages`` needs page_id and url; other columns are ignored. A rule fits its host
    and all subdomains if the path starts with the rule's; the longest wins. Where no
    rule fits, a logistic regression on hashed character n-grams of host and path
    decides. It learns from ``labelled`` (url, verdict), or without it from the
    addresses that rules settle, ``training_rows`` of them at most. With labels of
    fewer than two kinds, the only one is the verdict, or else allow. Returns page_id,
    host, path, rule, verdict and block_probability (null where a rule decides).
    """
    host, path = host_and_path()
    rule, verdict = longest_rule(rules)
    judged = pages.select(F.col("page_id"), host.alias("host"), path.alias("path")).select("*", rule.alias("rule"), verdict.alias("ruled"))
    if labelled is None:
        labels = judged.where("ruled is not null").select("host", "path", F.col("ruled").alias("verdict"))
    else:
        labels = labelled.where("verdict in ('allow', 'block')").select(host.alias("host"), path.alias("path"), "verdict")
    labels = labels.distinct().orderBy(F.xxhash64("host", "path", "verdict"), "host", "path", "verdict").limit(training_rows).checkpoint()
    kinds = [r.verdict for r in labels.select("verdict").distinct().collect()]
    if len(kinds) < 2:
        sure = F.when(F.col("rule").isNull(), F.lit(float(kinds == ["block"])))
        return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.lit(kinds[0] if kinds else "allow")).alias("verdict"), sure.alias("block_probability"))
    terms = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    grams = F.concat(_grams("host"), _grams("path"))
    model = LogisticRegression(maxIter=30, regParam=0.001, labelCol="label").fit(terms.transform(labels.select(grams.alias("grams"), (F.col("verdict") == "block").cast("double").alias("label"))))
    scored = model.transform(terms.transform(judged.withColumn("grams", grams)))
    blocked = F.col("prediction") == 1.0
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.when(blocked, "block").otherwise("allow")).alias("verdict"), F.when(F.col("rule").isNull(), vector_to_array("probability")[1]).alias("block_probability"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and the rule that says so."""
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet"))
