"""The filter audit against a plain run of every order; all rows are made up for the test."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from staffline.llm import filter_audit

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int, toxic int"


def plain(rows, labels):
    """Counts for each part, order and step, by running the filters one after the other."""
    seen, failed = {}, []
    for i, text, _ in rows:
        own = i is not None, i or 0
        seen[text or ""] = min(seen.get(text or "", own), own)
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search(r"[#$%&*|]", text)), seen[text] < (i is not None, i or 0)
        marks = [m for m in labels if i is not None and m[0] == i]
        failed.append((lang or "", {f for f, bad in zip("ABCDE", tests, strict=True) if bad}, any(m[1] == 1 for m in marks), any(m[2] == 1 for m in marks)))
    out, removals = {}, Counter()
    for part in {x[0] for x in failed}:
        every = [x for x in failed if x[0] == part]
        for order in permutations("ABCDE"):
            left = every
            for step, f in enumerate(order, 1):
                gone, left = [x for x in left if f in x[1]], [x for x in left if f not in x[1]]
                removals[part, f] += len(gone)
                fails = sum(f in x[1] for x in every)
                out[part, "".join(order), step] = f, len(left), len(gone), fails - len(gone), sum(x[1] == {f} for x in every), sum(x[2] for x in gone), sum(x[3] for x in gone)
    return {k: (*v, removals[k[0], v[0]]) for k, v in out.items()}


def found(rows):
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows.collect()}


def test_audit_equals_running_every_order(spark):
    long = " ".join(f"w{i}" for i in range(250))
    rows = [(1, long, "en"), (2, long, "de"), (2, long, "de"), (None, long + " #", "en"), (4, long + " #", None), (5, None, ""), (6, "", "en"), (7, " \t ", "en"), (8, "AB c " * 120, "en"), (9, "* " * 300, "de"), (10, "é" * 97 + "ABC", None), (11, "é" * 96 + "ABCD", None), (12, long * 5000, "en")]
    labels = [(1, 1, 0), (1, 0, 1), (2, 1, 1), (8, None, 1), (None, 1, 1), (99, 1, 1)]
    docs = spark.createDataFrame(rows, DOCS).withColumns({"part": F.lit(1), "words": F.lit("x"), "content": F.lit(None).cast("string")})
    marks = spark.createDataFrame(labels, LABELS).withColumn("good", F.lit("x"))
    assert found(filter_audit.audit_orders(filter_audit.failed_filters(docs, marks))) == plain(rows, labels)
    assert filter_audit.audit_orders(filter_audit.failed_filters(docs.where("false"), marks)).count() == 0


def test_other_numbers_of_filters(spark):
    failed = spark.createDataFrame([("x", 0b11, 1, 0), ("x", 0b10, 0, 0), ("x", 0, 1, 1)], "part string, fails int, good int, toxic int")
    got = found(filter_audit.audit_orders(failed, ["first", "second"]))
    assert got[("x", "firstsecond", 2)] == ("second", 1, 1, 1, 1, 0, 0, 3)
    assert got[("x", "secondfirst", 2)] == ("first", 1, 0, 1, 0, 0, 0, 1)
    with pytest.raises(ValueError, match="filters"):
        filter_audit.audit_orders(failed, "ABCDEFG")
