"""Remove every passage of 200 bytes or more that also stands elsewhere in the corpus.

Every 200-byte window is compared with all others, but few by themselves.  The
smallest 50-byte hash in a window is its anchor; equal windows have equal
anchors, and neighbouring windows share one.  Chunks of text first ask how
often each anchor, and each stretch of windows around one, occurs at all.  An
anchor found once settles its windows, as does a stretch found twice; only
windows whose anchor recurs in other surroundings are looked up one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.arrays import prepare, slices, substring_hashes
from squall.llm.components import stored
from squall.llm.exchange import answers, pack, questions, repeated_keys, unpack

WINDOW = 200
ANCHOR = 50
CHUNK_BYTES = 4 << 20

# Tasks that add up what the chunks ask for: so many at least, and one for every so many chunks of a large corpus, as
# many as fit in memory, since every chunk writes a row to each of them.
OWNERS, CHUNKS_PER_OWNER = 64, 32

_ASKED = "chunk long, owner long, keys binary, counts binary"
_ANSWERED = "chunk long, owner long, counts binary"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole texts, compressed together: ids, where each text begins, and the bytes."""
    for k, (batch, data, offsets) in enumerate(slices(batches, "text", CHUNK_BYTES)):
        yield pa.RecordBatch.from_pylist([{"chunk": (TaskContext.get().partitionId() << 32) + k, "ids": batch.column("id").to_pylist(), "offsets": offsets.tolist(), "data": pack(data)}])


class Stretches:
    """Runs of window starts [first, last] that share an anchor, with a key for the anchor and one for all their bytes."""

    def __init__(self, row: dict):
        self.data, self.offsets = unpack(row["data"]), np.array(row["offsets"])
        n = len(self.data)
        self.first = self.last = np.zeros(0, dtype=np.int64)
        self.anchor = self.whole = np.zeros(0, dtype=np.uint64)
        if n < WINDOW:
            return
        at = np.arange(n - ANCHOR + 1)
        place = np.uint64(0xFFFFFFFF)  # half of each number is the hash, half its place, so that ties go to the first
        low = substring_hashes(self.data, at, at + ANCHOR) & ~place | at.astype(np.uint64)
        span, width = WINDOW - ANCHOR + 1, 1
        while 2 * width <= span:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        low = np.minimum(low[:len(low) - (span - width)], low[span - width:]) & place
        starts = np.arange(len(low))
        inside = np.repeat(self.offsets[1:], np.diff(self.offsets))[:len(low)] >= starts + WINDOW
        starts, low = starts[inside], low[inside].astype(np.int64)
        if not len(starts):
            return
        new = np.flatnonzero((np.diff(low) != 0) | (np.diff(starts) != 1)) + 1
        self.first, self.last = starts[np.concatenate([[0], new])], starts[np.concatenate([new - 1, [len(starts) - 1]])]
        anchors = low[np.concatenate([[0], new])]
        self.anchor = substring_hashes(self.data, anchors, anchors + ANCHOR) | np.uint64(1)
        self.whole = substring_hashes(self.data, self.first, self.last + WINDOW) & ~np.uint64(1)

    def keys(self) -> np.ndarray:
        return np.concatenate([self.anchor, self.whole])

    def settle(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Stretches found twice, and the starts of windows to look up one by one."""
        anchor, whole = totals[:len(self.first)], totals[len(self.first):]
        mixed = (anchor > whole) | (anchor == 65_535)
        length = (self.last - self.first + 1)[mixed]
        begin = np.repeat(self.first[mixed] - np.concatenate([[0], np.cumsum(length)[:-1]]), length) if mixed.any() else np.zeros(0, dtype=np.int64)
        return whole > 1, begin + np.arange(len(begin))


def _ask_stretches(owners: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if asked := questions(row["chunk"], Stretches(row).keys(), owners):
                    yield pa.RecordBatch.from_pylist(asked)
    return run


def _ask_windows(owners: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        found = Stretches(row)
        starts = found.settle(answers(found.keys(), right.to_pylist()))[1]
        asked = questions(row["chunk"], substring_hashes(found.data, starts, starts + WINDOW), owners)
        return pa.Table.from_pylist(asked, schema=pa.schema([("chunk", pa.int64()), ("owner", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]))
    return run


def _remove(left: pa.Table, right: pa.Table) -> pa.Table:
    row, replies = left.to_pylist()[0], right.to_pylist()
    found = Stretches(row)
    twice, starts = found.settle(answers(found.keys(), [r for r in replies if r["step"] == 1]))
    again = answers(substring_hashes(found.data, starts, starts + WINDOW), [r for r in replies if r["step"] == 2]) > 1
    edges = np.zeros(len(found.data) + 1, dtype=np.int64)
    np.add.at(edges, found.first[twice], 1)
    np.add.at(edges, found.last[twice] + WINDOW, -1)
    np.add.at(edges, starts[again], 1)
    np.add.at(edges, starts[again] + WINDOW, -1)
    gone = np.cumsum(edges)[:-1] > 0
    out = []
    for key, a, b in zip(row["ids"], found.offsets[:-1], found.offsets[1:]):
        cut = gone[a:b]
        out.append({"id": key, "n_bytes": int(b - a), "n_removed": int(cut.sum()), "n_spans": int((np.diff(cut.astype(np.int8), prepend=0) == 1).sum()),
                    "kept": found.data[a:b][~cut].tobytes()})
    return pa.Table.from_pylist(out, schema=pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without its repeated passages: id (BIGINT), `n_bytes`, `n_removed`, `n_spans`, `kept` (binary).

    A byte goes when a 200-byte string that covers it also starts at another
    place, in the same text or another one; all copies go.  Matches never cross
    texts and are judged on the input.  `kept` holds the remaining UTF-8 bytes
    and may end or begin inside a character.  A null text is empty; rows that
    repeat an id are documents of their own.
    """
    prepare(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    chunks = stored(texts.mapInArrow(_chunks, "chunk long, ids array<long>, offsets array<long>, data binary"), "text-chunks")
    owners = max(OWNERS, chunks.count() // CHUNKS_PER_OWNER)

    def counted(asked: DataFrame) -> DataFrame:
        return stored(asked.repartition(owners, "owner").groupBy("owner").applyInArrow(repeated_keys, _ANSWERED), "repeats")

    stretches = counted(chunks.mapInArrow(_ask_stretches(owners), _ASKED))
    windows = counted(chunks.groupBy("chunk").cogroup(stretches.groupBy("chunk")).applyInArrow(_ask_windows(owners), _ASKED))
    replies = stretches.withColumn("step", F.lit(1)).unionAll(windows.withColumn("step", F.lit(2)))
    cut = chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(_remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.withColumnRenamed("id", id_column)
