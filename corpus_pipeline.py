"""Prepare a document table for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
unchanged; the last one replaces texts by token ids.  `run` writes every
stage's result to the shared folder and hands it to the next, so a lost
executor costs at most the stage it was working on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm import bpe, decontamination, exact_dedup, quality, similarity_join
from squall.llm.components import stored
from squall.llm.queries import MIN_QUALITY, RANK_FILE
from squall.sources.tables import read_table

# Dropped ids are sent to every task up to this many (8 bytes each); beyond it, documents are shuffled to them.
BROADCAST_IDS = 2_000_000


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in `dropped`."""
    dropped = stored(dropped.select("doc_id").distinct(), "dropped")
    few = dropped.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(dropped) if few else dropped, "doc_id", "left_anti").select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that the quality classifier, trained on the labelled ones, scores low."""
    labels = read_table(spark, data_dir, "labels").where(~quality.in_fold(F.col("doc_id"), 5, 0))
    weights = quality.train(docs, labels)
    return quality.score(docs, weights, score_column="_quality").where(F.col("_quality") >= MIN_QUALITY).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal texts keep the one with the smallest id."""
    return without(docs, exact_dedup.find_copies(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every class of near copies keep the document with the smallest id."""
    return without(docs, similarity_join.similar_documents(docs).where("class_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that repeat ten words in a row (or all, if fewer) of a benchmark item."""
    grams = decontamination.test_grams(read_table(spark, data_dir, "benchmark"))
    return without(docs, decontamination.find_hits(docs, grams))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace texts by the token ids of the vocabulary in TOKENIZER_DIR."""
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)).drop("text")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the tokenized corpus."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
