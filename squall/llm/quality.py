"""Quality classifier: hashed word n-grams under logistic regression.

The weights are learned with follow-the-regularised-leader (FTRL-proximal)
updates, several learners each taking a share of the labelled documents and
the results averaged.  A score is the logistic function of one sparse dot
product per document.

Features are counts of hashed n-grams divided by their number in the text:
words and word pairs as written in lower case, and runs of three word *forms*
(lower case, capitalised, upper case, digits, a given run of symbols, and
whether the word repeats one just before it), which carry over to words never
seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.llm.arrays import ALPHANUMERIC, ASCII_LOWER, NOT_WHITE, find_words, mix, prepare, slices, substring_hashes

FEATURE_BITS = 18
TRAINING_ROWS = 20_000
LEARNERS = 4
PASSES = 2

# FTRL-proximal settings: learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-4, 1e-4

_UPPER = np.zeros(256, dtype=bool)
_UPPER[ord("A"):ord("Z") + 1] = True
_LOWER = np.zeros(256, dtype=bool)
_LOWER[ord("a"):ord("z") + 1] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[ord("0"):ord("9") + 1] = True


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all rows, one per n-gram, and where each row's begin."""
    runs = [find_words(data, offsets, member) for member in (ALPHANUMERIC, NOT_WHITE & ~ALPHANUMERIC)]
    start, end = (np.concatenate([r[k] for r in runs]) for k in (0, 1))
    order = np.argsort(start, kind="stable")
    start, end, row = start[order], end[order], runs[0][2] + runs[1][2]
    symbol = order >= len(runs[0][0])
    if not len(start):
        return np.zeros(0, dtype=np.int64), np.zeros(len(row), dtype=np.int64)
    words = substring_hashes(ASCII_LOWER[data], start, end)
    some = {name: np.add.reduceat(np.append(member[data], False).astype(np.int64), np.stack([start, end], 1).ravel())[::2] > 0
            for name, member in (("upper", _UPPER), ("lower", _LOWER), ("digit", _DIGIT))}
    form = np.where(symbol, words, (some["upper"] + 2 * some["lower"] + 4 * some["digit"] + 8 * _UPPER[data[start]]).astype(np.uint64))
    again = np.zeros(len(words), dtype=bool)
    again[1:] |= words[1:] == words[:-1]
    again[2:] |= words[2:] == words[:-2]
    form = mix(form + np.uint64(1 << 40) * (again & ~symbol).astype(np.uint64))
    last, last2 = np.roll(words, 1), np.roll(form, 1)
    last3 = np.roll(form, 2)
    first = row[:-1][np.diff(row) > 0]
    second = np.minimum(first + 1, len(words) - 1)
    last[first] = last2[first] = last3[first] = last3[second] = 0
    kinds = np.stack([mix(words), mix(words + mix(last + np.uint64(1))), mix(form + np.uint64(2)),
                      mix(form + mix(last2 + mix(last3 + np.uint64(3))))], axis=1).ravel()
    return (kinds >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), row * 4


class Ftrl:
    """FTRL-proximal logistic regression; feature 2**FEATURE_BITS is the constant term."""

    def __init__(self) -> None:
        self.z = np.zeros((1 << FEATURE_BITS) + 1)
        self.n = np.zeros((1 << FEATURE_BITS) + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(at)
        g = (1.0 / (1.0 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / ALPHA * w
        self.n[at] = n + g * g


# A text's n-gram shares add up to this, so that one n-gram in a few matters beside the constant term.
SCALE = 20.0


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train one learner on a share of the labelled rows; returns its weights."""
    model, rows = Ftrl(), []
    for batch, data, offsets in slices(batches, "text"):
        found, row = features(data, offsets)
        for k, label in enumerate(batch.column("label").to_pylist()):
            at, count = np.unique(found[row[k]:row[k + 1]], return_counts=True)
            x = SCALE * count / max(row[k + 1] - row[k], 1)
            rows.append((np.append(at, 1 << FEATURE_BITS).astype(np.int32), np.append(x, 1.0).astype(np.float32), label))
    for _ in range(PASSES):
        for k in np.random.default_rng(7).permutation(len(rows)):
            model.learn(*rows[k])
    if rows:
        w = model.weights(slice(None))
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(w[at]), pa.array(np.full(len(at), len(rows)))], ["feature", "weight", "rows"])


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
          max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn weights from the labelled documents; a label of 1 marks a good text.

    At most `max_rows` labelled rows are used, picked by a hash of the id, so
    that the labels can be sent to every task and few texts are shuffled.  Rows
    with a null label or id are left out.
    """
    prepare(docs.sparkSession)
    chosen = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .select(id_column, F.col(label_column).cast("int").alias("label"))
              .orderBy(F.xxhash64(id_column), id_column, "label").limit(max_rows))
    texts = (docs.select(id_column, F.coalesce(F.col(text_column), F.lit("")).alias("text"))
             .join(F.broadcast(chosen), id_column))
    # Only the chosen rows are shuffled; sorted, they give the same weights every time.
    texts = texts.repartition(LEARNERS).sortWithinPartitions(id_column, "label", "text").select("text", "label")
    learned = texts.mapInArrow(_learn, "feature long, weight double, rows long").toArrow()
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    if learned.num_rows:
        at, w, rows = (column.to_numpy() for column in learned.columns)
        constant = at == 1 << FEATURE_BITS
        weights += np.bincount(at, w * rows, len(weights)) / max(rows[constant].sum(), 1)
    return weights


def score(docs: DataFrame, weights: np.ndarray, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add `score_column` (replacing one of that name), the probability that a text is good; empty and null texts get that of the constant term."""
    spark = docs.sparkSession
    prepare(spark)
    shared = spark.sparkContext.broadcast(weights)
    docs = docs.drop(score_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch, data, offsets in slices(batches, text_column):
            found, row = features(data, offsets)
            total = np.concatenate([[0.0], np.cumsum(w[found])])
            margin = w[-1] + SCALE * (total[row[1:]] - total[row[:-1]]) / np.maximum(np.diff(row), 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1.0 / (1.0 + np.exp(-np.clip(margin, -35, 35))))], [*batch.schema.names, score_column])

    return docs.mapInArrow(run, docs.limit(0).withColumn(score_column, F.lit(0.0)).schema)


def in_fold(id_column: Column, folds: int, fold: int) -> Column:
    """True for rows whose id, as text, falls into `fold` of `folds` by CRC-32."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds == fold
