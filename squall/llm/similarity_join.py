"""N-gram Jaccard join by chosen paths.

Documents are sets of five-word shingles.  Each run splits them on sampled
tokens that similar sets tend to share - the MinHash values at sampled places
of a sketch.  Runs are repeated with other samples until a pair at the
similarity bound is missed with less than a given probability.  In a small
bucket every pair is a candidate.  A large one is divided again by as many
runs while that saves comparisons; what remains is compared completely, block
against block, and gives counts of links instead of the links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.llm.arrays import ALPHANUMERIC, gram_hashes, mix, prepare, slices, word_hashes
from squall.llm.components import components, stored

SHINGLE = 5
MIN_SIMILARITY = 0.8
RECALL = 0.998

# Places in a sketch, and the number of them that a run samples.
SKETCH, DEPTH = 48, 2

# Largest bucket whose pairs are listed; larger ones are compared in blocks of about so many documents and shingles.
BUCKET, BLOCK, BLOCK_SHINGLES = 32, 1024, 1 << 20

# Shingles of a block that are compared at a time.
COLUMNS = 4096

# Ids of documents with a candidate are sent to every task up to this many (8 bytes each); beyond it, texts are shuffled to them.
BROADCAST_IDS = 2_000_000


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every document with words: a digest of its shingle set and its MinHash sketch."""
    odd = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)
    for batch, data, offsets in slices(batches, "text"):
        shingles = gram_hashes(word_hashes(data, offsets, ALPHANUMERIC), SHINGLE, short=True)
        full = np.flatnonzero(np.diff(shingles.row))
        if not len(full):
            continue
        low = np.stack([np.minimum.reduceat(shingles.hashes * k, shingles.row[full]) for k in odd], axis=1).astype(np.int64)
        digests = []
        for row in full:
            members = np.unique(shingles.hashes[shingles.row[row]:shingles.row[row + 1]])
            digests.append(np.array([members.sum(), mix(members + np.uint64(1)).sum(), len(members)], dtype=np.uint64).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(full)), pa.array(digests, pa.binary()),
             pa.ListArray.from_arrays(np.arange(len(full) + 1, dtype=np.int32) * SKETCH, pa.array(low.ravel()))], ["id", "digest", "sketch"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's shingle set, as sorted 64-bit hashes."""
    for batch, data, offsets in slices(batches, "text"):
        shingles = gram_hashes(word_hashes(data, offsets, ALPHANUMERIC), SHINGLE, short=True)
        sets = [np.unique(shingles.hashes[a:b]).astype(np.int64) for a, b in zip(shingles.row[:-1], shingles.row[1:])]
        at = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(at, pa.array(np.concatenate(sets)))], ["id", "shingles"])


def _split(path: Column, sketch: Column) -> Column:
    """The path one split further: the token at a place that the path itself samples."""
    return F.xxhash64(path, F.element_at(sketch, (F.pmod(path, F.lit(SKETCH)) + 1).cast("int")))


def runs_for(recall: float) -> int:
    """Runs that find a pair at the similarity bound with this probability, however often its buckets are divided."""
    agreeing = [(k / SKETCH, math.comb(SKETCH, k) * MIN_SIMILARITY ** k * (1 - MIN_SIMILARITY) ** (SKETCH - k)) for k in range(SKETCH + 1)]
    runs, missed = 0, 1.0
    while missed > 1 - recall:
        runs, missed = runs + 1, 0.0
        for share, probability in agreeing:
            lost = 0.0
            for _ in range(50):  # a bucket that holds the pair may lose it when it is divided in turn
                lost = (1 - share ** DEPTH * (1 - lost)) ** runs
            missed += probability * lost
    return runs


def _divide(buckets: DataFrame, runs: int) -> DataFrame:
    """Divide buckets (parent, whole, id, sketch) by several runs: (parent, whole, path, id, n) of the parts with n > 1 documents."""
    rows = buckets.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))))
    # Runs begin at different places of the sketch; two that shared one would lose the same pairs.
    start = F.element_at("sketch", (F.pmod(F.pmod(F.xxhash64("parent"), F.lit(SKETCH)) + F.col("run"), F.lit(SKETCH)) + 1).cast("int"))
    rows = rows.withColumn("path", F.xxhash64("parent", "run", start))
    for _ in range(DEPTH - 1):
        rows = rows.withColumn("path", _split(F.col("path"), F.col("sketch")))
    rows = rows.select("parent", "whole", "path", "id")
    return stored(rows.join(rows.groupBy("path").agg(F.count("*").alias("n")).where("n > 1"), "path"), "buckets")


def similar_buckets(sketches: DataFrame, recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """Buckets (path, id, n) that hold nearly all similar pairs between them.

    A bucket of more than `block` documents is divided while its parts need
    less than half of its comparisons.
    """
    runs = runs_for(recall)
    rows = _divide(sketches.select(F.lit(0).cast("long").alias("parent"), F.lit(0).cast("long").alias("whole"), "id", "sketch"), runs)
    settled = rows.where(F.col("n") <= block).select("path", "id", "n")
    while not (wide := rows.where(F.col("n") > block).select(F.col("path").alias("parent"), F.col("n").alias("whole"), "id")).isEmpty():
        parts = _divide(wide.join(sketches, "id"), runs)
        # A document in a part of n is compared n times.
        dense = stored(parts.groupBy("parent", "whole").agg(F.sum("n").alias("work")).where("2 * work >= whole * whole").select("parent"), "dense")
        rows = parts.join(dense, "parent", "left_anti")
        settled = (settled.unionAll(wide.join(dense, "parent", "left_semi").select(F.col("parent").alias("path"), "id", F.col("whole").alias("n")))
                   .unionAll(rows.where(F.col("n") <= block).select("path", "id", "n")))
    return settled


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of the lists, and the number of the list that holds each."""
    return lists.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))


def _common(a: pa.ListArray, b: pa.ListArray) -> np.ndarray:
    """How many values each list of `a` shares with each list of `b`; lists hold a value once."""
    sides = [_flat(a), _flat(b)]
    shared = np.intersect1d(sides[0][0], sides[1][0])
    places = []
    for values, row in sides:
        at = np.searchsorted(shared, values)
        held = np.flatnonzero(np.append(shared, 0)[at] == values) if len(shared) else np.zeros(0, dtype=np.int64)
        held = held[at[held] < len(shared)]
        order = held[np.argsort(at[held], kind="stable")]
        places.append((at[order], row[order]))
    common = np.zeros((len(a), len(b)), dtype=np.float32)
    for first in range(0, len(shared), COLUMNS):
        marks = []
        for (at, row), n in zip(places, common.shape):
            low, high = np.searchsorted(at, [first, first + COLUMNS])
            mark = np.zeros((n, min(COLUMNS, len(shared) - first)), dtype=np.float32)
            mark[row[low:high], at[low:high] - first] = 1
            marks.append(mark)
        common += marks[0] @ marks[1].T
    return common.astype(np.int64)


def _roots(linked: np.ndarray) -> np.ndarray:
    """For every node of a symmetric link matrix, the first node that it is connected to."""
    root = np.full(len(linked), -1)
    for node in range(len(linked)):
        reached = np.array([node] if root[node] < 0 else [], dtype=np.int64)
        while len(reached):
            root[reached] = node
            reached = np.flatnonzero(linked[reached].any(axis=0) & (root < 0))
    return root


def _compare(rows: pa.Table) -> pa.Table:
    """Compare two blocks of a bucket, or one with itself: (id, root, linked) of the documents with a link.

    `root` is a document of the same class.  `linked` counts the linked
    documents, copies included, but no pair that shares an earlier bucket too.
    """
    rows = rows.combine_chunks()
    block = rows["block"].to_numpy()
    same = rows["low"][0] == rows["high"][0]
    sides = [np.flatnonzero(block == rows[side][0].as_py()) for side in ("low", "high")]
    n = rows.num_rows
    a, b = (rows.take(pa.array(side)).combine_chunks() for side in sides)
    lists = lambda name: [side[name].chunk(0) for side in (a, b)] if a.num_rows and b.num_rows else None
    linked, counts = np.zeros((n, n), dtype=bool), np.zeros(n, dtype=np.int64)
    if shingles := lists("shingles"):
        common = _common(*shingles)
        size_a, size_b = (s.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) for s in shingles)
        similar = common >= MIN_SIMILARITY * (size_a[:, None] + size_b[None, :] - common)
        if same:
            np.fill_diagonal(similar, False)
        linked[np.ix_(*sides)] = similar
        linked |= linked.T
        counted = (similar & (_common(*lists("earlier")) == 0)).astype(np.float64)
        copies = rows["copies"].to_numpy().astype(np.float64)
        counts[sides[0]] += (counted @ copies[sides[1]]).astype(np.int64)
        if not same:
            counts[sides[1]] += (copies[sides[0]] @ counted).astype(np.int64)
    kept = np.flatnonzero(linked.any(axis=1))
    ids = rows["id"].to_numpy()
    return pa.table({"id": ids[kept], "root": ids[_roots(linked)[kept]], "linked": counts[kept]})


def compare_buckets(large: DataFrame, within: DataFrame, sets: DataFrame, block: int = BLOCK) -> DataFrame:
    """Compare all documents of each large bucket (path, id): (id, root, linked), see `_compare`.

    `within` (id, paths) lists the large buckets of each document, `sets` has
    (id, shingles, copies).
    """
    sizes = large.join(sets.select("id", F.size("shingles").alias("size")), "id").groupBy("path").agg(
        F.ceil(F.greatest(F.count("*") / block, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    cut = large.join(sizes, "path").withColumn("block", F.pmod(F.xxhash64("path", "id"), F.col("blocks")).cast("int"))
    tasks = (cut.join(within, "id").select("path", "id", "block", F.filter("paths", lambda p: p < F.col("path")).alias("earlier"),
                                           F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("path", "id", "block", "earlier", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return stored(tasks.join(sets, "id").groupBy("path", "low", "high").applyInArrow(_compare, "id long, root long, linked long"), "compared")


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", recall: float = RECALL,
                      block: int = BLOCK) -> DataFrame:
    """Every document with its class of near copies: id, `class_id`, `copies`, `n_links`.

    Two documents are linked when the Jaccard similarity of their five-word
    shingles is at least 0.8 (a shorter text is one shingle); classes are the
    connected documents, named by their smallest id.  `copies` counts the
    documents with exactly this shingle set, itself included, and `n_links`
    the verified links to other documents.  A text without words, or null, is
    similar to nothing.  Ids must be integers; rows that repeat an id are read
    as one document.  Groups of more than `block` documents are compared by
    several tasks.
    """
    spark = docs.sparkSession
    prepare(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    sketches = stored(texts.mapInArrow(_sketches, "id long, digest binary, sketch array<long>"), "sketches")
    same = sketches.groupBy("digest").agg(F.min("id").alias("first"), F.countDistinct("id").alias("copies"))
    members = stored(sketches.select("id", "digest").distinct().join(same, "digest").select("id", "first", "copies"), "members")
    firsts = sketches.join(members.where("id = first").select("id"), "id", "left_semi").select("id", "sketch").dropDuplicates(["id"])
    buckets = similar_buckets(firsts, recall, block)
    large = stored(buckets.where(F.col("n") > BUCKET).select("path", "id"), "large")
    within = stored(large.groupBy("id").agg(F.collect_set("path").alias("paths")), "within")
    listed = buckets.where(F.col("n") <= BUCKET).groupBy("path").agg(F.collect_set("id").alias("ids"))
    pairs = listed.select(F.explode("ids").alias("a"), "ids").select("a", F.explode("ids").alias("b")).where("a > b").distinct()
    # Pairs that share a large bucket are compared and counted there.
    pairs = stored(pairs.join(within.select(F.col("id").alias("a"), F.col("paths").alias("of_a")), "a", "left")
                   .join(within.select(F.col("id").alias("b"), F.col("paths").alias("of_b")), "b", "left")
                   .where(~F.coalesce(F.arrays_overlap("of_a", "of_b"), F.lit(False))).select("a", "b"), "candidates")

    wanted = pairs.select(F.col("a").alias("id")).unionAll(pairs.select(F.col("b").alias("id"))).unionAll(within.select("id")).distinct()
    few = wanted.count() <= BROADCAST_IDS
    sets = stored(texts.join(F.broadcast(wanted) if few else wanted, "id", "left_semi").mapInArrow(_shingle_sets, "id long, shingles array<long>").dropDuplicates(["id"]), "sets")
    grouped = compare_buckets(large, within, sets.join(members.select("id", "copies"), "id"), block)
    compared = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    links = stored(compared.where(common >= MIN_SIMILARITY * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"), "similar")

    weight = members.where("id = first").select(F.col("id").alias("b"), "copies")
    linked = (links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).join(weight, "b").select(F.col("a").alias("first"), F.col("copies").alias("linked"))
              .unionAll(grouped.select("id", "linked")).groupBy("first").agg(F.sum("linked").alias("linked")))
    classes = members.join(components(links.unionAll(grouped.select("id", "root"))).withColumnRenamed("node", "first"), "first", "left").join(linked, "first", "left").select(
        "id", F.coalesce("component", "first").alias("class_id"), "copies", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    ids = docs.select(F.col(id_column).alias("id"))
    return ids.join(classes, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("copies", F.lit(1)).alias("copies"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
