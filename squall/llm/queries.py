"""Corpus queries `(spark, data_dir) -> DataFrame` over the stored document tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm import (
    bpe, decontamination, exact_dedup, html_extract, language_model, license_scan, quality, repeated_passages, sharding, similarity_join, token_alignment,
    word_bpe)
from squall.sources.tables import read_table

SHARDS = 8
MIN_QUALITY = 0.3
RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard among eight, its slot there, and its shard once a ninth is added."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays; white-space differences do not count."""
    found = exact_dedup.find_copies(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("text_digest")).alias("text_sha256"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes they decode to."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return bpe.decode_tokens(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    docs = read_table(spark, data_dir, "documents")
    hits = decontamination.count_hits(docs, decontamination.test_grams(read_table(spark, data_dir, "benchmark")))
    items = F.array_sort(F.col("items").cast("array<string>"))
    return hits.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of every document; one fold of five is never learned from, to judge the scores on."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    held_out = quality.in_fold(F.col("doc_id"), 5, 0)
    weights = quality.train(docs, labels.where(~held_out))
    return quality.score(docs, weights).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return html_extract.extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that documents declare."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return similarity_join.similar_documents(read_table(spark, data_dir, "documents"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of every document under a model that never counts one fold of seven."""
    docs = read_table(spark, data_dir, "documents")
    held_out = quality.in_fold(F.col("doc_id"), 7, 2)
    scored = language_model.score_texts(docs, ~held_out, quality.in_fold(F.col("doc_id"), 7, 3))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of passages of 200 bytes or more that stand elsewhere too."""
    cut = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def word_token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document by the vocabulary with word ends, with digests of its ids and of the text they decode to."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_FILE)
    encoded = word_bpe.encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return word_bpe.decode_tokens(encoded, vocabulary).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def tokenizer_links(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document, and how usual their links are in the corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = token_alignment.align_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, RANK_FILE), os.path.join(folder, PIECE_FILE))
    return found.select("doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum",
                        F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256)).alias("groups_sha256"))
