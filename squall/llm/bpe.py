"""Byte-level BPE: documents to token ids and back to bytes, with the tiktoken library.

The ranks come from a local rank file.  Long texts are cut where the split
pattern always ends a match, so their tokens are those of the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.arrays import prepare


SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts up to this many characters are encoded in one call.
CALL_CHARS = 10_000

# Unicode white space, the pattern's \s.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_GAP = re.compile(f"[{_WHITE}]{{1000,}}")
_BOUNDARY = re.compile(f"(?<=[^{_WHITE}])(?=[{_WHITE}])")

_ENCODINGS: dict[int, tiktoken.Encoding] = {}


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The rank file's bytes, read by Spark so that any storage it knows will do."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


def rank_table(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank; each line holds a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


def encoding(content: bytes) -> tiktoken.Encoding:
    """The encoding for a rank file, built once in each Python process."""
    key = hash(content)
    if key not in _ENCODINGS:
        _ENCODINGS[key] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=rank_table(content), special_tokens={})
    return _ENCODINGS[key]


def _parts(text: str) -> Iterator[str]:
    """Cut a text before white space that follows other characters, where no match of the pattern can span."""
    first = 0
    while len(text) - first > CALL_CHARS:
        cut = _BOUNDARY.search(text, first + CALL_CHARS)
        if cut is None:
            break
        yield text[first:cut.start()]
        first = cut.start()
    yield text[first:]


def encode(enc: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of one text, special tokens' strings being ordinary text.

    A gap of 1,000 or more white-space characters exceeds what the pattern
    engine can match, so its tokens are made directly: the pattern takes the
    whole gap at the end of a text, and all but its last character elsewhere.
    """
    if len(text) <= CALL_CHARS and not (len(text) >= 1000 and _LONG_GAP.search(text)):
        return enc.encode_to_numpy(text, disallowed_special=())
    found, first = [], 0
    for gap in _LONG_GAP.finditer(text):
        end = gap.end() if gap.end() == len(text) else gap.end() - 1
        found += [enc.encode_to_numpy(part, disallowed_special=()) for part in _parts(text[first:gap.start()])]
        found.append(np.array(enc._encode_single_piece(text[gap.start():end]), dtype=np.uint32))
        first = end
    found += [enc.encode_to_numpy(part, disallowed_special=()) for part in _parts(text[first:])]
    return np.concatenate(found)


def encode_texts(docs: DataFrame, rank_file: str, text_column: str = "text") -> DataFrame:
    """Add `token_ids` (array of int) to every document; a null text has none, like an empty one."""
    spark = docs.sparkSession
    prepare(spark)
    content = spark.sparkContext.broadcast(read_ranks(spark, rank_file))
    docs = docs.drop("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(content.value)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                ids = [encode(enc, t or "") for t in batch.column(text_column).to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, tokens], [*batch.schema.names, "token_ids"])

    schema = docs.limit(0).withColumn("token_ids", F.lit(None).cast("array<int>")).schema
    return docs.mapInArrow(run, schema)


def decode_tokens(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add `decoded` (binary), the exact bytes that each row's `token_ids` stand for."""
    spark = encoded.sparkSession
    content = spark.sparkContext.broadcast(read_ranks(spark, rank_file))
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = rank_table(content.value)
        pieces = np.empty(max(ranks.values()) + 1, dtype=object)
        for token, rank in ranks.items():
            pieces[rank] = token
        vocabulary = pa.array(pieces, pa.large_binary())
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                lists = batch.column("token_ids")
                rows = np.concatenate([[0], np.cumsum(np.array(lists.value_lengths().fill_null(0)))]).astype(np.int64)
                joined = vocabulary.take(lists.flatten())
                _, ends, data = joined.buffers()
                at = np.frombuffer(ends, dtype=np.int64)[rows] if len(joined) else np.zeros(len(rows), dtype=np.int64)
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(at.tobytes()), data])
                yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.binary())], [*batch.schema.names, "decoded"])

    schema = encoded.limit(0).withColumn("decoded", F.lit(None).cast("binary")).schema
    return encoded.mapInArrow(run, schema)
