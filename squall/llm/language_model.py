"""Score texts with a word-pair language model smoothed by deleted interpolation.

The probability of a word mixes its maximum-likelihood estimate after the word
before it, its estimate on its own, and a uniform share.  The mixture depends
on how often the word before was seen; the weights of each such frequency
bucket are learned by expectation-maximisation on documents whose own counts
are deleted from the estimates.

Counts of all word pairs are too many to send to every task, and a row per
pair and document is too much to shuffle.  So documents are read in chunks of
some 5 MB: a chunk asks for the counts of its distinct words and pairs, in
sorted blocks by key range; the task that owns a range adds up what all chunks
hold and answers each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.llm.arrays import NOT_WHITE, mix, prepare, slices, word_hashes
from squall.llm.components import stored
from squall.llm.exchange import key_ranges, pack, unpack

CHUNK_BYTES = 5 << 20

# Tasks that add up what the chunks ask for: so many at least, and one for every so many chunks of a large corpus, as
# many as fit in memory, since every chunk writes a row to each of them.
OWNERS, CHUNKS_PER_OWNER = 64, 8
END = np.uint64(0x5DEECE66D)  # the token that ends every text; it is also the context of a first word

# How a document is used: only scored, counted, or counted and used to learn the mixture.
SCORED, COUNTED, TUNING = 0, 1, 2

# Estimates are binned by a quarter of a power of two to learn the mixture.
BINS_PER_OCTAVE = 4
EM_ROUNDS = 60


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbered tokens, tuning texts in odd chunks of their own: per chunk its distinct tokens, each text's tokens, ids and uses."""
    ids, uses, lengths, tokens, size, made = [], [], [], [], 0, 0

    def chunk() -> pa.RecordBatch:
        distinct, at = np.unique(np.concatenate(tokens), return_inverse=True)
        row = {"chunk": 2 * ((TaskContext.get().partitionId() << 32) + made) + int(uses[0][0] == TUNING), "ids": pa.concat_arrays(ids), "uses": np.concatenate(uses),
               "lengths": np.concatenate(lengths), "vocabulary": pack(distinct), "tokens": pack(at.astype(np.uint32))}
        return pa.RecordBatch.from_pylist([{k: v.tolist() if isinstance(v, np.ndarray) else v.to_pylist() if isinstance(v, pa.Array) else v for k, v in row.items()}],
                                          schema=pa.schema([("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), ("uses", pa.list_(pa.int32())),
                                                            ("lengths", pa.list_(pa.int32())), ("vocabulary", pa.binary()), ("tokens", pa.binary())]))

    for batch, data, offsets in slices(batches, "text"):
        words = word_hashes(data, offsets, NOT_WHITE)
        ids.append(batch.column("id"))
        uses.append(np.array(batch.column("use")))
        lengths.append(np.diff(words.row) + 1)
        tokens.append(np.insert(words.hashes, words.row[1:], END))
        size += len(data)
        if size >= CHUNK_BYTES:
            yield chunk()
            ids, uses, lengths, tokens, size, made = [], [], [], [], 0, made + 1
    if ids:
        yield chunk()


@dataclass
class Keys:
    """What a chunk asks for: sorted keys of its distinct words (odd) and pairs (even), and which each token has."""

    keys: np.ndarray
    word_at: np.ndarray
    pair_at: np.ndarray
    use: np.ndarray
    start: np.ndarray


def _keys(row: dict) -> Keys:
    tokens = unpack(row["vocabulary"])[unpack(row["tokens"])]
    lengths = np.array(row["lengths"])
    before = np.roll(tokens, 1)  # a text's first word comes after the END of the text before
    pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens) & ~np.uint64(1)
    keys, at = np.unique(np.concatenate([mix(tokens) | np.uint64(1), pairs]), return_inverse=True)
    return Keys(keys, at[:len(tokens)], at[len(tokens):], np.repeat(np.array(row["uses"]), lengths), np.concatenate([[0], np.cumsum(lengths)[:-1]]))


def _ask(owners: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                asked = _keys(row)
                both = np.concatenate([asked.word_at, asked.pair_at])
                counted, tuning = (np.bincount(both[np.tile(asked.use >= use, 2)], minlength=len(asked.keys)).astype(np.uint32) for use in (COUNTED, TUNING))
                edges = key_ranges(asked.keys, owners)
                for owner, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    if b > a:
                        steps = np.diff(asked.keys[a:b], prepend=np.uint64(0))
                        yield pa.RecordBatch.from_pylist([{"chunk": row["chunk"], "owner": owner, "keys": pack(steps), "counted": pack(counted[a:b]), "tuning": pack(tuning[a:b])}])
    return run


def _answer(asked: pa.Table) -> pa.Table:
    """Add up a key range over all chunks; each chunk gets the totals in the order it asked."""
    rows = asked.to_pylist()
    parts = [np.cumsum(unpack(r["keys"]), dtype=np.uint64) for r in rows]
    keys, at = np.unique(np.concatenate(parts), return_inverse=True)
    totals = [np.bincount(at, np.concatenate([unpack(r[name]) for r in rows]), len(keys)).astype(np.uint64) for name in ("counted", "tuning")]
    distinct = [int(np.count_nonzero((keys & np.uint64(1) == 1) & (total > 0))) for total in (totals[0], totals[0] - totals[1])]
    edges = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    return pa.Table.from_pylist([
        {"chunk": r["chunk"], "owner": r["owner"], "counted": pack(totals[0][at[a:b]]), "tuning": pack(totals[1][at[a:b]]),
         "words": distinct[0] if k == 0 else 0, "words_without_tuning": distinct[1] if k == 0 else 0}
        for k, (r, a, b) in enumerate(zip(rows, edges[:-1], edges[1:]))])


@dataclass
class Mixture:
    """Totals of the corpus and the weights (pair, word, uniform) for each bucket of the context's count."""

    tokens: int
    words: int
    weights: np.ndarray


def _bucket(context: np.ndarray) -> np.ndarray:
    """0 for a context never seen, else one more than the power of two at or below its count."""
    return np.where(context > 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1, 0)


def _token_counts(left: pa.Table, right: pa.Table, name: str) -> tuple[dict, Keys, np.ndarray]:
    row = left.to_pylist()[0]
    asked = _keys(row)
    blocks = sorted(right.select(["owner", name]).to_pylist(), key=lambda r: r["owner"])
    return row, asked, np.concatenate([unpack(r[name]) for r in blocks]).astype(np.float64)


def _estimates(asked: Keys, count: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: the count of its context, and its estimates after that context and alone."""
    word = count[asked.word_at]
    context = np.roll(word, 1)
    return context, count[asked.pair_at] / np.maximum(context, 1), word / max(tokens, 1)


def _tuning_cells(tokens: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        _, asked, counted = _token_counts(left, right, "counted")
        context, pair, word = _estimates(asked, counted - _token_counts(left, right, "tuning")[2], tokens)
        used = asked.use == TUNING
        bins = [np.where(p > 0, np.round(-BINS_PER_OCTAVE * np.log2(np.maximum(p, 2.0 ** -60))), 999).astype(np.int64) for p in (pair[used], word[used])]
        cells, n = np.unique((_bucket(context[used]) * 1000 + bins[0]) * 1000 + bins[1], return_counts=True)
        return pa.table({"cell": cells, "n": n})
    return run


def learn_weights(cells: np.ndarray, n: np.ndarray, words: int) -> np.ndarray:
    """Expectation-maximisation of each bucket's mixture over binned held-out estimates."""
    weights = np.tile([0.5, 0.4, 0.1], (64, 1))
    weights[0] = [0.0, 0.9, 0.1]
    bucket, bins = cells // 1_000_000, np.stack([cells // 1000 % 1000, cells % 1000], 1)
    estimates = np.column_stack([np.where(bins == 999, 0.0, 2.0 ** (-bins / BINS_PER_OCTAVE)), np.full(len(cells), 1 / (words + 1))])
    for _ in range(EM_ROUNDS):
        share = estimates * weights[bucket]
        share *= (n / np.maximum(share.sum(1), 1e-300))[:, None]
        # One imagined token for each part keeps every weight above zero, so that no text is impossible.
        total = np.stack([np.bincount(bucket, share[:, k], len(weights)) for k in range(3)], 1) + (weights > 0)
        weights = total / total.sum(1, keepdims=True)
    return weights


def _score(model: Mixture):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        row, asked, count = _token_counts(left, right, "counted")
        context, pair, word = _estimates(asked, count, model.tokens)
        mixture = model.weights[_bucket(context)]
        chance = np.log10(mixture[:, 0] * pair + mixture[:, 1] * word + mixture[:, 2] / (model.words + 1))
        own = count[asked.word_at]
        base = np.log10((own + 1) / (model.tokens + model.words + 1))
        return pa.table({"id": pa.array(row["ids"], pa.int64()), "n_tokens": pa.array(row["lengths"], pa.int64()),
                         "n_known": np.add.reduceat((own > 0).astype(np.int64), asked.start), "train_tokens": np.full(len(asked.start), model.tokens),
                         "base_score": np.add.reduceat(base, asked.start), "score": np.add.reduceat(chance, asked.start)})
    return run


def score_texts(docs: DataFrame, counted: Column, tuning: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text by a model of those for which `counted` holds.

    `tuning` picks the counted documents on which the mixture is learned; their
    own counts are left out of the estimates for that step and are part of the
    final ones.  Words are runs without ASCII white space, A-Z in lower case;
    every text ends with one more token.  Returns id (BIGINT), `n_tokens`,
    `n_known` (tokens seen in counted texts), `train_tokens` (all tokens
    counted), `base_score` (log10 probability under add-one single-word
    estimates) and `score` (that of the model).  A null text is empty and has
    one token.  Rows that repeat are scored, and counted, once each.
    """
    prepare(docs.sparkSession)
    use = F.when(F.coalesce(counted, F.lit(False)), F.when(F.coalesce(tuning, F.lit(False)), TUNING).otherwise(COUNTED)).otherwise(SCORED)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), use.alias("use"))
    kind = "chunk long, ids array<long>, uses array<int>, lengths array<int>, vocabulary binary, tokens binary"
    chunks = stored(texts.where(F.col("use") == TUNING).mapInArrow(_chunks, kind).unionAll(texts.where(F.col("use") != TUNING).mapInArrow(_chunks, kind)), "chunks")
    owners = max(OWNERS, chunks.count() // CHUNKS_PER_OWNER)
    asked = chunks.select("chunk", "uses", "lengths", "vocabulary", "tokens").mapInArrow(_ask(owners), "chunk long, owner long, keys binary, counted binary, tuning binary")
    answers = stored(asked.repartition(owners, "owner").groupBy("owner").applyInArrow(
        _answer, "chunk long, owner long, counted binary, tuning binary, words long, words_without_tuning long"), "counts")
    tokens = chunks.select(F.inline(F.arrays_zip("uses", "lengths"))).groupBy("uses").agg(F.sum("lengths")).collect()
    total = {r[0]: int(r[1]) for r in tokens}
    words, fewer = (int(x or 0) for x in answers.agg(F.sum("words"), F.sum("words_without_tuning")).head())
    both = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk"))
    tuning_chunks = chunks.where("chunk % 2 = 1").groupBy("chunk").cogroup(answers.where("chunk % 2 = 1").groupBy("chunk"))
    cells = tuning_chunks.applyInArrow(_tuning_cells(total.get(COUNTED, 0)), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    weights = learn_weights(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(np.float64), fewer)
    model = Mixture(total.get(COUNTED, 0) + total.get(TUNING, 0), words, weights)
    return both.applyInArrow(_score(model), "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double").withColumnRenamed("id", id_column)
