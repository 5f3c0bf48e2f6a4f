"""Exact de-duplication through an extendible-hash index.

Every text is filed under a 64-bit key.  A directory maps the leading bits of
a key to a bucket; a bucket holding too many texts is split by one more bit,
doubling the directory when needed.  Each bucket is then owned by one task,
which walks its texts in key order, chains different texts whose keys collide,
compares bytes, and files one entry per distinct text in the shared folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.arrays import prepare
from squall.session import run_folder

BUCKET_TEXTS = 50_000
ENTRY = "key long, text string, keep_id long, copies long"


def one_space(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _merge(rows: pa.Table) -> pa.Table:
    """One row per (key, text), compared byte by byte, with the smallest id and the number of copies."""
    merged = rows.group_by(["key", "text"]).aggregate([("keep_id", "min"), ("copies", "sum")])
    return merged.rename_columns([{"keep_id_min": "keep_id", "copies_sum": "copies"}.get(c, c) for c in merged.column_names]).select(
        ["key", "text", "keep_id", "copies"])


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold copies that arrive together, so that a text with very many copies is sent on only a few times."""
    for batch in batches:
        yield from _merge(pa.Table.from_batches([batch])).to_batches()


def _file_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk texts in key order; only the chain of the current key is held back between batches."""

    def entries(chain: pa.Table) -> Iterator[pa.RecordBatch]:
        digests = [hashlib.sha256(t.as_buffer()).digest() for column in chain["text"].cast(pa.large_binary()).chunks for t in column]
        yield from pa.table({"text_digest": pa.array(digests, pa.binary()), "keep_id": chain["keep_id"],
                             "group_size": chain["copies"]}).combine_chunks().to_batches()

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        current = rows["key"][-1]
        merged = _merge(rows if held is None else pa.concat_tables([held, rows], promote_options="permissive"))
        open_chain = pc.equal(merged["key"], current)
        yield from entries(merged.filter(pc.invert(open_chain)))
        held = merged.filter(open_chain)
    if held is not None:
        yield from entries(held)


def bucket_directory(loads: dict[int, int], depth: int, capacity: int) -> list[int]:
    """The bucket of each directory slot, given the number of texts under each `depth`-bit prefix.

    Slots start in one bucket; one that is over capacity splits into halves
    until it fits or holds a single slot.  A bucket is named by its first slot.
    """
    total = [0]
    for slot in range(1 << depth):
        total.append(total[-1] + loads.get(slot, 0))
    directory, todo = [0] * (1 << depth), [(0, 1 << depth)]
    while todo:
        first, width = todo.pop()
        if width > 1 and total[first + width] - total[first] > capacity:
            todo += [(first, width // 2), (first + width // 2, width // 2)]
        else:
            directory[first:first + width] = [first] * width
    return directory


def _slot(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth).cast("int") if depth else F.lit(0)


def split_buckets(keys: DataFrame, capacity: int) -> tuple[int, list[int]]:
    """Double the directory until no slot is over capacity because of different keys; (depth, directory).

    `keys` has one row per text with its `key`.  Texts that share a key cannot
    be split apart; they are counted once here and chained by their owner.
    """
    depth = 0
    while True:
        loads = {r[0]: r[1] for r in keys.groupBy(_slot(F.col("key"), depth).alias("slot")).agg(F.approx_count_distinct("key", 0.02)).collect()}
        most = max(loads.values(), default=0)
        if most <= capacity or depth >= 20:
            return depth, bucket_directory(loads, depth, capacity)
        depth += max(1, (most // capacity).bit_length())


def build_index(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                capacity: int = BUCKET_TEXTS) -> DataFrame:
    """File every distinct text; returns the stored entries (`text_digest`, `keep_id`, `group_size`).

    `text_digest` is the SHA-256 of the text as normalised by `one_space`,
    `keep_id` the smallest id among its copies.
    """
    prepare(spark)
    text = one_space(F.col(text_column))
    depth, directory = split_buckets(docs.select(F.xxhash64(text).alias("key")), capacity)
    slots = F.array(*[F.lit(b) for b in directory]) if len(directory) <= 64 else None
    rows = docs.select(F.xxhash64(text).alias("key"), text.alias("text"), F.col(id_column).cast("long").alias("keep_id"), F.lit(1).cast("long").alias("copies"))
    texts = rows.mapInArrow(_merge_batches, ENTRY).withColumn("slot", _slot(F.col("key"), depth))
    if slots is not None:
        texts = texts.withColumn("bucket", F.element_at(slots, F.col("slot") + 1))
    else:
        table = spark.createDataFrame(list(enumerate(directory)), "slot int, bucket int")
        texts = texts.join(F.broadcast(table), "slot")  # at most 2**20 slots of two integers
    owned = (texts.repartition(max(len(set(directory)), 1), "bucket").sortWithinPartitions("key")
             .select("key", "text", "keep_id", "copies"))
    path = run_folder(spark, "text-index")
    owned.mapInArrow(_file_bucket, "text_digest binary, keep_id long, group_size long").write.parquet(path)
    return spark.read.parquet(path)


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", capacity: int = BUCKET_TEXTS) -> DataFrame:
    """For every document, the copy that stays: id, `keep_id`, `group_size`, `kept`, `text_digest`.

    Texts are equal when they match after `one_space`; of equal texts the one
    with the smallest id stays.  A null text equals an empty one.  Rows that
    repeat an id with the same text are one document to this operator: all of
    them carry `kept`.
    """
    index = build_index(docs.sparkSession, docs, id_column, text_column, capacity)
    keyed = docs.select(F.col(id_column), F.unhex(F.sha2(one_space(F.col(text_column)), 256)).alias("text_digest"))
    return keyed.join(index, "text_digest").select(
        id_column, "keep_id", "group_size", F.col("keep_id").eqNullSafe(F.col(id_column)).alias("kept"), "text_digest")
