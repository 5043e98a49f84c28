"""Exact joins of documents whose word shingles have a high Jaccard similarity.

Jaccard distance is a metric, but in text nearly all distances are close to 1, so
pivots drawn from the documents cannot part a whole corpus: every document would
lie near every border. Regions therefore come in two steps.

1. Coarse regions. The shingles of a document are dealt into parts by hash. Two
   linked sets differ in fewer shingles than they fill parts, so one filled part is
   equal in both; documents that share a part's content lie in one region. Sets are
   compared within size classes, and a document near a class border joins both.
   Shingles that several documents have are not dealt: without them linked sets
   differ no more, and passages that many documents quote join no regions.
2. Voronoi cells. Inside a region documents are compared with pivots. By the triangle
   inequality only documents whose distances to a pivot differ by at most the radius
   can be linked, and those linked to one pivot are connected already. A region of
   many documents is split into blocks that share its pivots; documents that no
   pivot connects are then compared with every block.

Every comparison is exact, and none is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import shards as S
from staffline.llm.components import components
from staffline.llm.tokens import inside, mix, run_hashes, word_hashes

#: Ratio between the bounds of neighbouring size classes.
CLASS_RATIO = 1.25

#: Documents of one region compared in one task.
BLOCK = 5000

#: Pivots that the blocks of a large region share.
PIVOTS = 8

#: How many documents make a shingle common. Results don't depend on it.
COMMON_IN = 8

#: A document without an id, which belongs to no region.
NO_ID = -(1 << 63)

#: What a shard tells of itself, beside what it asks others: pairs of documents, and sizes of sets.
PAIRS, SIZES = -1, -2


def shingle_sets(column: pa.ChunkedArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin.

    A text with fewer words than a shingle is one shingle as a whole; one without words has none.
    """
    hashes, first = word_hashes(column, lower=True)
    count = np.diff(first)
    found = run_hashes(hashes, words)
    at = np.flatnonzero(inside(first, words))
    text, found = np.searchsorted(first, at, "right") - 1, found[at]
    short = np.flatnonzero((count > 0) & (count < words))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(words - 1):
            has = count[short] > k
            whole[has] = mix(whole[has] * np.uint64(3) + hashes[first[short[has]] + k])
        text, found = np.append(text, short), np.append(found, whole)
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
    text, found = text[new], found[new]
    return found, np.searchsorted(text, np.arange(len(count) + 1))


def size_classes(largest: int, percent: int) -> list[tuple[int, int, int]]:
    """Least and greatest set size of each class, border documents included, and its number of parts.

    Linked sets a and b with |a| <= |b| have |b| <= |a| * 100 / percent and differ in at
    most |a| * (100 - percent) / percent shingles.
    """
    out, low = [], 1
    while low <= largest:
        top = max(low, int(low * CLASS_RATIO) - 1)
        most = top * (100 - percent) // percent
        # An eighth more parts than needed, as some stay empty.
        out.append((low, top * 100 // percent, most + most // 8 + 2 if most else 1))
        low = top + 1
    return out


def _cells(found: np.ndarray, buckets: int) -> np.ndarray:
    """Where shingles are counted: their bucket, then 24 bits. A few share a cell, which may make them common together."""
    bucket = S.bucket_of(found, buckets)
    return (bucket << 24) | (found & np.uint64(0xFFFFFF)).astype(np.int64)


def _pack(cells: np.ndarray) -> bytes:
    return cells.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 3, 4), np.uint8)
    out[:, :3] = np.frombuffer(packed, np.uint8).reshape(-1, 3)
    return out.view("<u4").ravel().astype(np.int64)


def _common_cells(dealt: DataFrame, words: int, count: int) -> DataFrame:
    """Rows (shard, bucket, cells): the cells of each shard whose shingles are common in all documents."""

    def tell(table: pa.Table) -> pa.Table:
        cells = np.sort(_cells(shingle_sets(table["text"], words)[0], count))
        # More than COMMON_IN of a kind say nothing new.
        cells = cells[np.append(np.ones(min(len(cells), COMMON_IN), bool), cells[COMMON_IN:] != cells[:-COMMON_IN])]
        cuts = np.searchsorted(cells, np.arange(count + 1) << 24)
        held = np.flatnonzero(np.diff(cuts)).tolist()
        packed = [_pack(cells[cuts[b] : cuts[b + 1]] & 0xFFFFFF) for b in held]
        return pa.table({"bucket": pa.array(held, pa.int32()), "shard": pa.array([S.shard_of(table)] * len(held), pa.int32()), "cells": pa.array(packed, pa.binary())})

    def meet(table: pa.Table) -> pa.Table:
        parts = [_unpack(x) for x in table["cells"].to_pylist()]
        cells, times = np.unique(np.concatenate(parts), return_counts=True)
        common = np.zeros(1 << 24, bool)
        common[cells[times >= COMMON_IN]] = True
        return table.set_column(2, "cells", pa.array([_pack(np.unique(x[common[x]])) for x in parts], pa.binary()))

    schema = "bucket int, shard int, cells binary"
    return S.by_bucket(S.by_shard(dealt, tell, schema), meet, schema)


def region_keys(found: np.ndarray, first: np.ndarray, percent: int, usual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which linked sets share one at least, and the text of each. usual: which shingles are common."""
    size = np.diff(first)
    keys, texts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    spread = mix(found + np.uint64(0x632BE59BD9B4E019))
    for number, (low, high, parts) in enumerate(size_classes(int(size.max(initial=0)), percent)):
        mine = np.flatnonzero((size >= low) & (size <= high))
        if not len(mine):
            continue
        n = size[mine]
        at = np.arange(int(n.sum())) + np.repeat(first[mine] - np.append(0, np.cumsum(n)[:-1]), n)
        row = np.repeat(np.arange(len(mine)), n)
        at, row = at[~usual[at]], row[~usual[at]]
        part = ((spread[at] >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)
        cell = row * parts + part
        held = np.bincount(cell, minlength=len(mine) * parts) > 0
        order = np.argsort(cell, kind="stable")
        total = np.add.reduceat(spread[at][order], np.append(0, np.cumsum(np.bincount(cell, minlength=len(held))[held])[:-1])) if len(at) else spread[:0]
        cells = np.flatnonzero(held)
        keys.append(mix(total + mix((cells % parts + 1).astype(np.uint64) * np.uint64(1 << 20) + np.uint64(number))))
        texts.append(mine[cells // parts])
        # Sets that fill too few parts may differ in each of them. If both do, they share one of their first shingles.
        filled = held.reshape(-1, parts).sum(axis=1)
        for text in mine[filled <= n * (100 - percent) // percent].tolist():
            shingles, late = found[first[text] : first[text + 1]], usual[first[text] : first[text + 1]]
            shingles = np.concatenate([shingles[~late], shingles[late]])
            lead = shingles[: len(shingles) - -(-len(shingles) * percent // 100) + 1]
            keys.append(mix(lead ^ np.uint64(number + 1)))
            texts.append(np.full(len(lead), text))
    return np.concatenate(keys), np.concatenate(texts)


def _send(keys: np.ndarray, docs: np.ndarray, shard: int, buckets: int) -> pa.Table:
    """Sorted keys cut into buckets by their leading bits, then in the order of documents, which packs well.

    Their last 32 bits do: the few documents that meet by chance are told apart later.
    """
    bucket = S.bucket_of(keys, buckets)
    order = np.lexsort((docs, bucket))
    keys, docs, bucket = keys[order].astype(np.uint32), docs[order], bucket[order]
    found, rows = S.cut(bucket)
    return pa.table(
        {
            "bucket": pa.array(found, pa.int32()),
            "shard": pa.array([shard] * len(rows), pa.int32()),
            "keys": pa.array([keys[a:b].tobytes() for a, b in rows], pa.binary()),
            "extra": pa.array([docs[a:b].tobytes() for a, b in rows], pa.binary()),
        }
    )


def _regions(docs: DataFrame, words: int, percent: int, shard_bytes: int) -> DataFrame:
    """Rows with a partner: two places that share a region. Others: the document at a place, with n_shingles.

    A place is the shard's number and the row in it, which messages need half as many bytes
    for as for an id. Only documents that share a region bring their shingles and the digest
    of these (content).
    """
    count = S.shard_count(docs, shard_bytes)
    dealt = S.deal(docs, count)

    def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
        found, first = shingle_sets(table["text"], words)
        common = [_unpack(x) | (b << 24) for b, x in zip(answers["bucket"].to_pylist(), answers["cells"].to_pylist(), strict=True)]
        usual = np.isin(_cells(found, count), np.concatenate(common)) if common else np.zeros(len(found), bool)
        keys, text = region_keys(found, first, percent, usual)
        has_id = S.ids_of(table)[text] != NO_ID
        keys, text = keys[has_id], text[has_id]
        order = np.lexsort((text, keys))
        keys, doc = keys[order], text[order].astype(np.uint32)
        new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        head = doc[new][np.cumsum(new) - 1] if len(keys) else doc
        shard = S.shard_of(table)
        pairs = np.unique(np.stack([doc, head])[:, doc != head], axis=1).astype(np.int64) + (shard << 32)
        own = pa.table(
            {
                "bucket": pa.array([shard] * 2, pa.int32()),
                "shard": pa.array([PAIRS, SIZES], pa.int32()),
                "keys": pa.array([pairs[0].tobytes(), np.diff(first).astype(np.int64).tobytes()], pa.binary()),
                "extra": pa.array([pairs[1].tobytes(), None], pa.binary()),
            }
        )
        return pa.concat_tables([_send(keys[new], doc[new], shard, count), own])

    def meet(table: pa.Table) -> pa.Table:
        """What each shard's documents meet here, and what the shard of this number told of its own."""
        own = table.filter(pa.compute.less(table["shard"], 0))
        table = table.filter(pa.compute.greater_equal(table["shard"], 0))
        keys, n = S.unpack(table, "keys", np.uint32)
        shard = np.repeat(table["shard"].to_numpy(), n).astype(np.int64)
        docs = S.unpack(table, "extra", np.uint32)[0] + (shard << 32)
        order = np.lexsort((docs, keys))
        keys, docs, shard = keys[order], docs[order], shard[order]
        new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        run = np.cumsum(new) - 1
        several = np.bincount(run)[run] > 1 if len(keys) else new
        head = docs[new][run] if len(keys) else docs
        shard, docs, head = np.unique(np.stack([shard[several], docs[several], head[several]]), axis=1)
        cuts = np.flatnonzero(np.diff(shard, prepend=-1))
        parts = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(shard)], strict=True)) if len(cuts) else []
        return pa.table(
            {
                "shard": pa.array([*shard[cuts].tolist(), *own["bucket"].to_pylist()], pa.int32()),
                "kind": pa.array([*[PAIRS] * len(parts), *own["shard"].to_pylist()], pa.int32()),
                "docs": pa.array([*(docs[i:j].tobytes() for i, j in parts), *own["keys"].to_pylist()], pa.binary()),
                "partners": pa.array([*(head[i:j].tobytes() for i, j in parts), *own["extra"].to_pylist()], pa.binary()),
            }
        )

    def tell(table: pa.Table, answers: pa.Table) -> pa.Table:
        """Each pair once, however many keys it shares, and the shingles of documents that have a partner."""
        place = np.arange(len(table)) + (S.shard_of(table) << 32)
        sizes = S.unpack(answers.filter(pa.compute.equal(answers["kind"], SIZES)), "docs", np.int64)[0]
        answers = answers.filter(pa.compute.equal(answers["kind"], PAIRS))
        docs, partners = S.unpack(answers, "docs", np.int64)[0], S.unpack(answers, "partners", np.int64)[0]
        pairs = np.unique(np.stack([docs, partners])[:, docs != partners], axis=1)
        met = np.isin(place, np.append(docs, partners)) & (sizes > 0)
        found, first = shingle_sets(table["text"].filter(pa.array(met)), words)
        sets: list[bytes | None] = [None] * len(table)
        for row, i, j in zip(np.flatnonzero(met).tolist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
            sets[row] = found[i:j].tobytes()
        links = pa.table({"place": pairs[0], "partner": pairs[1]})
        rows = pa.table({"place": place, "doc_id": table["doc_id"], "n_shingles": sizes, "content": pa.array([x and hashlib.md5(x).digest() for x in sets], pa.binary()), "shingles": pa.array(sets, pa.binary())})
        return pa.concat_tables([links, rows], promote_options="default").select(["place", "partner", "doc_id", "n_shingles", "content", "shingles"])

    # Stored first, so that the cells of all shingles are off the disks before the keys are sent.
    with S.releasing_shuffles(docs.sparkSession):
        common = S.written(_common_cells(dealt, words, count))
    sent = S.with_answers(dealt, common, ask, S.MESSAGE)
    met = S.by_bucket(sent, meet, "shard int, kind int, docs binary, partners binary")
    return S.with_answers(dealt, met, tell, "place bigint, partner bigint, doc_id bigint, n_shingles bigint, content binary, shingles binary")


def link_sets(sets: list[np.ndarray], percent: int, loose: np.ndarray | None = None, group: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs (i, j) that connect all sets which links connect.

    loose: only pairs with such a set count. group: sets of one group are known to be connected.
    """
    size = np.array([len(x) for x in sets], np.int64)
    first = np.append(0, np.cumsum(size))
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    group = np.arange(len(sets)) if group is None else np.unique(group, return_inverse=True)[1]
    radius = 1 - percent / 100 + 1e-9
    pivots: list[np.ndarray] = []
    mark = np.zeros(len(values), bool)
    partners = _partners(codes, first, percent)
    out = []
    for i in np.arange(len(sets)) if loose is None else np.flatnonzero(loose):
        near = partners(i) & (group != group[i]) & (100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i]))
        if loose is None:
            near[:i] = False
        for distance in pivots:
            near &= np.abs(distance - distance[i]) <= radius
        if not near.any():
            continue
        mine = codes[first[i] : first[i + 1]]
        mark[mine] = True
        if len(pivots) < PIVOTS and near.sum() > 8:
            both = np.add.reduceat(mark[codes].astype(np.int64), first[:-1])
            pivots.append(1 - both / (size + size[i] - both))
            at = np.flatnonzero(near)
            both = both[at]
        else:
            at = np.flatnonzero(near)
            both = np.add.reduceat(mark[codes].astype(np.int64), first[:-1])[at] if len(at) > 200 else np.array([np.count_nonzero(mark[codes[first[j] : first[j + 1]]]) for j in at.tolist()])
        mark[mine] = False
        linked = at[100 * both >= percent * (size[at] + size[i] - both)]
        if len(linked):
            out += [(int(i), int(j)) for j in linked]
            group[np.isin(group, group[linked])] = group[i]
    return out


def _partners(codes: np.ndarray, first: np.ndarray, percent: int) -> Callable[[int], np.ndarray]:
    """For a set: the sets that have one of the few shingles, rarest first, of which a linked set shares one."""
    size = np.diff(first)
    row = np.repeat(np.arange(len(size)), size)
    count = np.bincount(codes)
    order = np.lexsort((codes, count[codes], row))
    lead = np.arange(len(codes)) - first[row] <= size[row] - -(-size[row] * percent // 100)
    code, of = codes[order][lead], row[lead]
    shared = count[code] > 1
    code, of = code[shared], of[shared]
    begin = np.searchsorted(of, np.arange(len(size) + 1))
    turn = np.argsort(code, kind="stable")
    holder = of[turn]
    low, high = np.searchsorted(code[turn], code, "left"), np.searchsorted(code[turn], code, "right")

    def find(i: int) -> np.ndarray:
        out = np.zeros(len(size), bool)
        for a, b in set(zip(low[begin[i] : begin[i + 1]].tolist(), high[begin[i] : begin[i + 1]].tolist(), strict=True)):
            out[holder[a:b]] = True
        return out

    return find


def _compare(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within each cell of members (cell, doc_id, shingles, loose, known)."""

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("doc_id", "ascending")])
        cell, ids = table["cell"].to_numpy(), table["doc_id"].to_numpy()
        loose, known = table["loose"].to_numpy(), table["known"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        cuts = np.append(np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), len(cell))
        pairs = []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            some = loose[a:b]
            pairs += [(ids[a + i], ids[a + j]) for i, j in link_sets(sets[a:b], percent, None if some.all() else some, known[a:b])]
        return pa.table({"a": pa.array([int(x[0]) for x in pairs], pa.int64()), "b": pa.array([int(x[1]) for x in pairs], pa.int64())})

    # Small cells share a task's call; cells of a large region are too many to matter.
    members = members.select("cell", "doc_id", "shingles", "loose", "known")
    return members.withColumn("call", F.pmod(F.xxhash64("cell"), F.lit(512))).groupBy("call").applyInArrow(lambda t: link(t.drop_columns("call")), "a bigint, b bigint")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, block: int = BLOCK, shard_bytes: int = S.SHARD_BYTES) -> DataFrame:
    """Groups of documents that links connect; a link is a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs doc_id and text; other columns are ignored. Sets hold the distinct
    shingles of ``words`` words, A-Z lower-cased; a shorter text is one shingle, and a
    null or blank one has none and links with nothing. Returns a row for each input
    row: doc_id, n_shingles and component_id, the smallest id that links reach. Rows
    with one id are one document as to links. A row with a null id stands alone, with
    a null component_id.
    """
    if not 0 < percent <= 100 or words < 1:
        raise ValueError("percent must be between 1 and 100, and words positive")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spark = docs.sparkSession
    with S.releasing_shuffles(spark):
        found = _regions(docs, words, percent, shard_bytes).checkpoint()
    regions = components(found.where("partner is not null").select(F.col("place").alias("a"), F.col("partner").alias("b")))
    sets = found.where("shingles is not null")
    with S.releasing_shuffles(spark):
        placed = S.written(sets.select("place", "doc_id", "content").join(regions.select(F.col("node").alias("place"), F.col("component").alias("region")), "place").drop("place"))
    sets = sets.select("doc_id", "content", "shingles")
    first = placed.groupBy("region", "content").agg(F.min("doc_id").alias("first"))
    copies = placed.join(first, ["region", "content"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    blocks = first.groupBy("region").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = first.withColumnRenamed("first", "doc_id").join(blocks, "region").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    pivots = members.where("blocks > 1").groupBy("region", F.pmod(F.xxhash64("content"), F.lit(PIVOTS)).alias("k")).agg(F.min_by(F.struct("doc_id", "content", "blocks"), "content").alias("pivot"))
    shared = pivots.select("region", "pivot.*").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = members.select("region", "block", "doc_id", "content").union(shared.select("region", "block", "doc_id", "content")).distinct()
    cells = cells.select(F.xxhash64("region", "block").alias("cell"), "doc_id", "content", F.lit(True).alias("loose"), F.col("doc_id").alias("known"))
    with S.releasing_shuffles(spark):
        links = _compare(cells.join(sets, ["doc_id", "content"]), percent).union(copies.where("a != b")).checkpoint()
    groups = components(links)
    if not blocks.where("blocks > 1").isEmpty():
        cells = _across_blocks(members.where("blocks > 1"), groups.checkpoint(), block)
        groups = components(links.union(_compare(cells.join(sets, ["doc_id", "content"]), percent)))
    sizes = found.where("partner is null").select("doc_id", "n_shingles")
    return sizes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _across_blocks(members: DataFrame, groups: DataFrame, block: int) -> DataFrame:
    """Cells in which documents outside their region's largest group meet every block."""
    known = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("known", F.coalesce("component", "doc_id"))
    largest = known.groupBy("region", "known").count().groupBy("region").agg(F.max_by("known", "count").alias("largest"))
    known = known.join(largest, "region").withColumn("loose", F.col("known") != F.col("largest"))
    turns = known.where("loose").groupBy("region").agg(F.ceil(F.count("*") / block).cast("int").alias("turns"))
    known = known.join(turns, "region")
    columns = ["region", "block", "turn", "doc_id", "content", "known", "loose"]
    every = known.withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))).withColumn("loose", F.lit(False)).select(columns)
    turn = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("turns")).cast("int")
    loose = known.where("loose").withColumn("turn", turn).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(columns)
    cells = loose.union(every).groupBy(columns[:-1]).agg(F.max("loose").alias("loose"))
    return cells.select(F.xxhash64("region", "block", "turn").alias("cell"), "doc_id", "content", "loose", "known")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 in 100 of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), words=3, percent=90)
