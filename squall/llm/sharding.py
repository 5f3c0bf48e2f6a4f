"""Deal documents into shards by jump consistent hashing.

A document's shard follows from its id and the number of shards alone, so no
ring or placement table is kept, and appending a shard moves only the share of
documents that the new shard takes over.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.llm.arrays import prepare


ROWS_PER_BLOCK = 100_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The jump consistent hash of each 64-bit key among `shards` shards."""
    keys = keys.astype(np.uint64)
    shard = np.full(len(keys), -1, dtype=np.int64)
    target = np.zeros(len(keys), dtype=np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = target[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        stride = float(1 << 31) / ((keys[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        target[moving] = ((shard[moving] + 1) * stride).astype(np.int64)
        moving = moving[target[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Column form of `jump_hash` for a BIGINT key."""

    def assign(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards), dtype="int32")

    return F.pandas_udf(assign, "int")(key)


def shard_documents(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Give every document a shard, a slot within it, and the shard it would have with one more.

    Returns id, `size` (UTF-8 bytes of the text plus one; a null text counts
    none), `text_crc32`, `shard`, `slot` and `grown_shard`.  Slots number each
    shard's rows from 0 without gaps.  They come from two steps: blocks of a
    shard (about 100,000 rows, by a hash of the id) are counted to find each
    block's first slot, then rows are numbered inside their block, so no task
    sorts a whole shard.  Rows with a null id share one shard; rows that
    repeat an id share its shard and take slots of their own.
    """
    prepare(docs.sparkSession)
    key = F.xxhash64(F.col(id_column))
    blocks = max(1, docs.count() // (shards * ROWS_PER_BLOCK))
    placed = docs.select(
        F.col(id_column),
        (F.coalesce(F.octet_length(F.col(text_column)), F.lit(0)) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text_column), F.lit("")).cast("binary")).alias("text_crc32"),
        shard_of(key, shards).alias("shard"),
        shard_of(key, shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(F.col(id_column), F.lit("block")), F.lit(blocks)).alias("_block"),
    )
    sizes = (docs.select(shard_of(key, shards).alias("shard"),
                         F.pmod(F.xxhash64(F.col(id_column), F.lit("block")), F.lit(blocks)).alias("_block"))
             .groupBy("shard", "_block").agg(F.count("*").alias("_rows")))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("shard", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("shard", "_block").orderBy(id_column, "text_crc32", "size")
    return (placed.withColumn("_at", F.row_number().over(within))
            .join(firsts, ["shard", "_block"])
            .select(id_column, "size", "text_crc32", "shard", (F.col("_first") + F.col("_at") - 1).alias("slot"), "grown_shard"))
