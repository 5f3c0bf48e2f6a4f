"""Benchmark decontamination with DataFrame operations only.

Every run of ten words of a benchmark item is a test n-gram.  The hashed
n-grams are broadcast and every window of every training document is looked up
among them; hits are verified word by word.  Callers remove whole documents or
just the words that were hit.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.operators.fence import fence

WINDOW = 10

# A broadcast holds at most this many test n-grams; larger benchmarks are looked up in several passes.
BROADCAST_GRAMS = 1_000_000

# Hash of the entry that every document finds once; a window that happened to have it would add nothing.
OWN_ENTRY = 0

# Words are runs of ASCII letters and digits and of any non-ASCII characters.
_OTHER = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def words(text: Column) -> Column:
    """The text's words with A-Z in lower case; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(f"[^{_OTHER}]+"), F.lit(0))


def test_grams(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text", window: int = WINDOW, min_words: int = 1) -> DataFrame:
    """The benchmark's n-grams: `hash`, `size`, `gram` (its words, joined) and `items` (the ids that hold it).

    An item with fewer words than `window`, but at least `min_words`, is one
    n-gram; items with null or wordless text give none.
    """
    items = benchmark.select(F.col(id_column).alias("item"), words(F.col(text_column)).alias("words"))
    items = fence(items, ["words"]).where(F.size("words") >= max(min_words, 1)).withColumn("size", F.least(F.size("words"), F.lit(window)))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("start")
    grams = items.select("item", "words", "size", starts).select("item", "size", F.slice("words", F.col("start"), F.col("size")).alias("gram"))
    return (grams.groupBy("size", "gram").agg(F.sort_array(F.collect_set("item")).alias("items"))
            .select(_hash(F.transform("gram", lambda w: F.xxhash64(w))).alias("hash"), "size", F.array_join("gram", " ").alias("gram"), "items"))


def _hash(word_hashes: Column) -> Column:
    return F.xxhash64(word_hashes)


def find_hits(docs: DataFrame, grams: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that hold a test n-gram; columns as `count_hits` gives them."""
    return count_hits(docs, grams, id_column, text_column).where("n_hit > 0")


def count_hits(docs: DataFrame, grams: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document with the test n-grams it holds: id, `spans` (first word from 0, end; sorted, merged), `items`, `n_words`, `n_hit`.

    `items` lists the benchmark ids whose n-grams occur (null ids are not
    listed), `n_hit` counts words.  Rows that repeat a document id are read
    as one document, as long as the longest of them.
    """
    count = grams.count()
    passes = max(1, -(-count // BROADCAST_GRAMS))
    sizes = [r[0] for r in grams.select("size").distinct().collect()] or [WINDOW]  # at most the window size
    # One more entry, which every document finds once, so that those without hits are counted in the same pass.
    own = grams.sparkSession.range(1).select(F.lit(OWN_ENTRY).cast("long").alias("hash"), F.lit(None).cast("string").alias("gram"), F.array().cast(grams.schema["items"].dataType).alias("items"))
    # Fenced, or the optimizer would find the words again for every window that is hashed.
    with_words = fence(docs.select(F.col(id_column), words(F.col(text_column)).alias("words")), ["words"])
    hashed = fence(with_words.select(id_column, "words", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")), ["hashes"])

    def windows(size: int) -> Column:
        starts = F.when(F.size("hashes") >= size, F.sequence(F.lit(1), F.size("hashes") - size + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: _hash(F.slice("hashes", at, F.lit(size))))

    found = None
    for size in sizes:
        for part in range(passes):
            some = grams.where((F.col("size") == size) & (F.pmod("hash", F.lit(passes)) == part)).drop("size")
            hashes = windows(size)
            if found is None:
                some, hashes = some.unionByName(own), F.concat(hashes, F.array(F.lit(OWN_ENTRY).cast("long")))
            looked_up = hashed.select(id_column, "words", hashes.alias("windows")).select(id_column, "words", F.posexplode("windows").alias("start", "hash"))
            same = some["gram"].isNull() | (F.array_join(F.slice(looked_up["words"], looked_up["start"] + 1, F.lit(size)), " ") == some["gram"])
            hits = looked_up.join(F.broadcast(some), (looked_up["hash"] == some["hash"]) & same).select(
                id_column, F.when(F.col("gram").isNotNull(), F.struct(F.col("start"), (F.col("start") + size).alias("end"))).alias("span"), "items",
                F.size("words").cast("long").alias("n_words"))
            found = hits if found is None else found.unionAll(hits)
    # One row per document: its hits are bounded by its own length.
    by_document = found.groupBy(id_column).agg(F.sort_array(F.collect_set("span")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"), F.max("n_words").alias("n_words"))
    merged = F.aggregate(
        "spans", F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, s: F.when((F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
                               F.concat(F.slice(done, 1, F.size(done) - 1),
                                        F.array(F.struct(F.element_at(done, -1)["start"].alias("start"),
                                                         F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))))
    by_document = fence(by_document.select(id_column, merged.alias("spans"), "items", "n_words"), ["spans"])
    return by_document.withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]))


def drop_documents(docs: DataFrame, hits: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents without any hit, unchanged; rows with a null id stay."""
    return docs.join(hits.select(id_column), id_column, "left_anti").select(*docs.columns)


def drop_spans(docs: DataFrame, hits: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All documents, without the words that were hit and the characters just before each."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    pieces = F.regexp_extract_all(text, F.lit(f"[{_OTHER}]*[^{_OTHER}]+"), F.lit(0))
    ends = F.concat(F.array(F.lit(0)), F.transform("_spans", lambda s: s["end"]))
    starts = F.concat(F.transform("_spans", lambda s: s["start"]), F.array(F.size("_pieces")))
    kept = F.flatten(F.zip_with(ends, starts, lambda end, start: F.slice(F.col("_pieces"), end + 1, start - end)))
    clean = F.concat(F.array_join(kept, ""), F.regexp_extract(text, f"[{_OTHER}]*$", 0))
    joined = docs.join(hits.select(id_column, F.col("spans").alias("_spans")), id_column, "left")
    joined = fence(joined.withColumn("_pieces", F.when(F.col("_spans").isNotNull(), pieces)), ["_pieces"])
    return joined.withColumn(text_column, F.when(F.col("_spans").isNull(), F.col(text_column)).otherwise(clean)).select(*docs.columns)
