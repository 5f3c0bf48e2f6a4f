"""Align the tokens that two tokenizers make of the same texts.

One tokenizer is byte-level BPE with a rank file, the other a sentencepiece
model.  Both cover the same bytes, so a text falls into groups at the places
where a token of each ends.  Places are found by divide and conquer: look for
a shared end near the middle of a stretch, by bisection among the other
tokenizer's ends, and go on with both halves; a stretch without one is a
group.  All stretches of a batch of texts take each step together.

Tokens of one group are linked where their bytes overlap.  Links are counted
over the whole corpus, so that each text can tell its usual links from odd ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm import bpe
from squall.llm.arrays import prepare
from squall.session import run_folder

# A linked pair of token ids is one number: the first times this, plus the second.
PAIR = 1 << 32

# Tokens aligned at a time, and pairs that a task counts before it passes them on.
SLICE_TOKENS = 1 << 18
TASK_PAIRS = 1 << 20

# Pair counts sent to every task at once (16 bytes each); more of them are sent in turns.
TURN_PAIRS = 1 << 23

_PROCESSORS: dict[int, sentencepiece.SentencePieceProcessor] = {}


def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The sentencepiece model, loaded once in each Python process."""
    key = hash(model)
    if key not in _PROCESSORS:
        _PROCESSORS[key] = sentencepiece.SentencePieceProcessor(model_proto=model)
    return _PROCESSORS[key]


def rank_bytes(content: bytes) -> list[bytes]:
    """The bytes of every token of a rank file."""
    found = {rank: token for token, rank in bpe.rank_table(content).items()}
    return [found.get(k, b"") for k in range(max(found) + 1)]


def piece_bytes(model: bytes) -> list[bytes]:
    """The bytes of every sentencepiece token; a byte token <0xHH> is that byte."""
    pieces = processor(model)
    return [bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k) else pieces.id_to_piece(k).replace("▁", " ").encode()
            for k in range(pieces.get_piece_size())]


def encode_both(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """Each document's ids by both tokenizers (first_ids, second_ids), stored; the text begins with one more space.

    A null or empty text has no ids, nor has one whose bytes a tokenizer changes.
    """
    spark = docs.sparkSession
    ranks, model = (spark.sparkContext.broadcast(bpe.read_ranks(spark, path)) for path in (rank_file, piece_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = bpe.encoding(ranks.value), processor(model.value)
        pieces = pa.array(piece_bytes(model.value), pa.large_binary())
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                both: tuple[list[np.ndarray], list[np.ndarray]] = [], []
                for text in batch.column("text").to_pylist():
                    ids = np.array(second.encode(text or "", num_threads=1), dtype=np.int32)
                    # Byte-level BPE keeps every byte; the other tokenizer may change some.
                    same = text and pieces.take(pa.array(ids)).buffers()[2].to_pybytes() == f" {text}".encode()
                    both[0].append(bpe.encode(first, f" {text}").astype(np.int32) if same else ids[:0])
                    both[1].append(ids if same else ids[:0])
                ids = [pa.ListArray.from_arrays(np.cumsum([0, *map(len, x)]).astype(np.int32), pa.array(np.concatenate(x))) for x in both]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *ids], ["doc_id", "first_ids", "second_ids"])

    docs = docs.select("doc_id", "text")
    encoded = docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, first_ids array<int>, second_ids array<int>")
    path = run_folder(spark, "token-ids")
    encoded.withColumn("place", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def group_starts(first: np.ndarray, second: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The first token of every group, by divide and conquer.

    `first` and `second` are the sorted ends of both tokenizers' tokens, `rows` the first token of each text and the number of all.
    """
    low, high = rows[:-1], rows[1:]
    starts = [low[high > low]]
    while True:
        divisible = high - low > 1
        low, high = low[divisible], high[divisible]
        if not len(low):
            return np.sort(np.concatenate(starts))
        middle, cut = (low + high) // 2, np.zeros(len(low), dtype=np.int64)
        waiting, away = np.arange(len(low)), 0
        while len(waiting):
            for at in {away, -away}:
                near = middle[waiting] + at
                inside = (near > low[waiting]) & (near < high[waiting])
                ends = first[near[inside] - 1]
                shared = second[np.searchsorted(second, ends)] == ends
                cut[waiting[inside][shared]] = near[inside][shared]
            away += 1
            waiting = waiting[(cut[waiting] == 0) & (away <= (high - low)[waiting] // 2 + 1)]
        low, high, cut = low[cut > 0], high[cut > 0], cut[cut > 0]
        starts.append(cut)
        # Stretches stay in text order, in which bisection is fastest.
        low, high = np.stack([low, cut], axis=1).ravel(), np.stack([cut, high], axis=1).ravel()


@dataclass
class Aligned:
    """Some texts' tokens: ids, each text's first token (`rows`) and each group's, by tokenizer; and all links in text order."""

    ids: tuple[np.ndarray, np.ndarray]
    rows: tuple[np.ndarray, np.ndarray]
    groups: tuple[np.ndarray, np.ndarray]
    pairs: np.ndarray
    link_rows: np.ndarray


def align_slice(batch: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]) -> Aligned:
    """Groups and links of a slice of encoded texts, given the bytes in each token of both vocabularies."""
    lists = [batch.column(name) for name in ("first_ids", "second_ids")]
    ids = tuple(x.flatten().to_numpy() for x in lists)
    rows = tuple(np.concatenate([[0], np.cumsum(x.value_lengths().to_numpy())]).astype(np.int64) for x in lists)
    first, second = (np.cumsum(size[x]) for size, x in zip(sizes, ids))
    if not len(first):
        nothing = np.zeros(0, dtype=np.int64)
        return Aligned(ids, rows, (nothing, nothing), nothing, rows[0])
    starts = group_starts(first, second, rows[0])
    starts_second = np.where(starts > 0, np.searchsorted(second, first[starts - 1]) + 1, 0)
    # Between two neighbouring ends of either kind lies one token of each: one link.
    ending = [np.zeros(first[-1] + 1, dtype=bool) for _ in ids]
    ending[0][first] = ending[1][second] = True
    ends = np.flatnonzero(ending[0] | ending[1])
    tokens = [np.cumsum(x[ends]) - x[ends] for x in ending]
    pairs = ids[0][tokens[0]].astype(np.int64) * PAIR + ids[1][tokens[1]]
    text_ends = np.concatenate([[0], first])[rows[0]]
    return Aligned(ids, rows, (starts, starts_second), pairs, np.searchsorted(ends, text_ends, "right"))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole rows with about SLICE_TOKENS tokens at a time."""
    for batch in batches:
        at = np.concatenate([[0], np.cumsum(batch.column("first_ids").value_lengths().to_numpy())])
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_TOKENS, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def merged_counts(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in order, with the sum of their counts."""
    together = np.concatenate(pairs)
    order = np.argsort(together, kind="stable")
    together = together[order]
    first = np.flatnonzero(np.diff(together, prepend=-1))
    return together[first], np.add.reduceat(np.concatenate(counts)[order], first) if len(first) else np.zeros(0, dtype=np.int64)


def count_links(encoded: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """How many links of the corpus join each pair of ids: (pair, links)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on() -> Iterator[pa.RecordBatch]:
            for at in range(0, len(pairs[0]), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(x[0][at:at + 100_000]) for x in (pairs, counts)], ["pair", "links"])

        pairs, counts = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for batch in slices(batches):
            for into, found in zip((pairs, counts), np.unique(align_slice(batch, sizes).pairs, return_counts=True)):
                into.append(found)
            if sum(map(len, pairs[1:])) > TASK_PAIRS:
                pairs, counts = ([x] for x in merged_counts(pairs, counts))
                if len(pairs[0]) > TASK_PAIRS:
                    yield from passed_on()
                    pairs, counts = [pairs[0][:0]], [counts[0][:0]]
        pairs, counts = ([x] for x in merged_counts(pairs, counts))
        yield from passed_on()

    return encoded.select("first_ids", "second_ids").mapInArrow(run, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))


def spelled_groups(found: Aligned, names: pa.Array) -> pa.Array:
    """Each text's groups as text: a1,a2|b1;a3|b2,b3.

    `names` has every id four times: the first tokenizer's followed by a comma, then by a bar, the second's by a comma, then by a semicolon.
    """
    sizes = [np.diff(starts, append=len(ids)) for starts, ids in zip(found.groups, found.ids)]
    offset, places, words = 0, [], []
    for k, (ids, starts) in enumerate(zip(found.ids, found.groups)):
        last = np.zeros(len(ids), dtype=np.int64)
        last[starts[1:] - 1] = last[-1:] = 1
        # Tokens of the other kind that stand before each token's group.
        others = np.concatenate([[0], np.cumsum(sizes[1 - k])])[k:len(starts) + k]
        places.append(np.arange(len(ids)) + np.repeat(others, sizes[k]))
        words.append(ids + (2 * k + last) * (len(names) // 4))
    order = np.empty(sum(map(len, words)), dtype=np.int64)
    order[np.concatenate(places)] = np.concatenate(words)
    spelled = names.take(pa.array(order))
    _, offsets, data = spelled.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[found.rows[0] + found.rows[1]].tolist() if len(order) else [0] * len(found.rows[0])
    data = memoryview(data or b"")
    return pa.array([bytes(data[a:max(a, b - 1)]) for a, b in zip(at[:-1], at[1:])], pa.binary()).cast(pa.string())


def rate_links(encoded: DataFrame, sizes: tuple[np.ndarray, np.ndarray], counts: DataFrame, best: np.ndarray, spell: bool) -> DataFrame:
    """Each text's sums over those of its links that `counts` has; with `spell`, its groups and numbers of tokens too."""
    spark = encoded.sparkSession
    table = counts.toArrow()
    order = np.argsort(pairs := table["pair"].to_numpy())
    known = spark.sparkContext.broadcast((pairs[order], table["links"].to_numpy()[order]))
    several = spark.sparkContext.broadcast(best)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (pairs, links), most = known.value, several.value
        names = pa.array([f"{k}{mark}" for mark in ",|,;" for k in range(max(map(len, sizes)))], pa.large_string())
        for batch in slices(batches):
            found = align_slice(batch, sizes)
            which, asked = pd.factorize(found.pairs)
            at = np.minimum(np.searchsorted(pairs, asked), max(len(pairs) - 1, 0))
            count = np.where(pairs[at] == asked, links[at], 0) if len(pairs) else np.zeros(len(asked), dtype=np.int64)
            usual = (count > 0) & (count == most[asked % PAIR])
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[which])])[found.link_rows]) for x in (usual.astype(np.int64), count)]
            own = [None] * 5
            if spell:
                groups = np.diff(np.searchsorted(found.groups[0], found.rows[0]))
                own = [*(np.diff(r) for r in found.rows), groups, np.diff(found.link_rows), spelled_groups(found, names)]
            own = [pa.nulls(batch.num_rows, kind) if x is None else pa.array(x, kind) for x, kind in zip(own, [pa.int64()] * 4 + [pa.string()])]
            yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("doc_id"), *map(pa.array, sums), *own],
                                             ["place", "doc_id", "n_best", "count_sum", "n_first", "n_second", "n_groups", "n_links", "groups"])

    doc_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(run, f"place long, doc_id {doc_type}, n_best long, count_sum long, n_first long, n_second long, n_groups long, n_links long, groups string")


def align_tokens(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """Align both tokenizers' tokens of every document.

    Returns one row per document: doc_id, n_first, n_second (tokens), n_groups, n_links, n_best (links that join their second
    id as often as any other does, corpus-wide), count_sum (corpus-wide counts of its links, summed) and groups, the ids as
    `a1,a2|b1;a3|b2,b3`.  A text without tokens (see `encode_both`) has zeros and an empty text there.  `docs` needs doc_id and
    text; other columns are ignored.
    """
    spark = docs.sparkSession
    prepare(spark)
    sizes = tuple(np.array(list(map(len, texts)), dtype=np.int64) for texts in (rank_bytes(bpe.read_ranks(spark, rank_file)), piece_bytes(bpe.read_ranks(spark, piece_file))))
    encoded = encode_both(docs, rank_file, piece_file)
    path = run_folder(spark, "link-counts")
    count_links(encoded, sizes).write.parquet(path)
    counts = spark.read.parquet(path)
    best = np.zeros(len(sizes[1]), dtype=np.int64)
    for row in counts.groupBy((F.col("pair") % PAIR).alias("id")).agg(F.max("links").alias("links")).collect():
        best[row.id] = row.links
    turns = max(1, -(-counts.count() // TURN_PAIRS))
    found = [rate_links(encoded, sizes, counts.where(F.pmod(F.xxhash64("pair"), F.lit(turns)) == k), best, spell=k == 0) for k in range(turns)]
    if turns > 1:
        rows = found[0]
        for more in found[1:]:
            rows = rows.unionAll(more)
        own = [F.max(name).alias(name) for name in ("n_first", "n_second", "n_groups", "n_links", "groups")]
        found = [rows.groupBy("place", "doc_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"), *own)]
    return found[0].select("doc_id", "n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum", "groups")
