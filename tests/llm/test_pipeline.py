"""Every stage of the corpus pipeline on made-up documents."""

import os
import random

import pytest

import corpus_pipeline
from squall.llm import bpe

DRAW = random.Random(6)
VOCABULARY = ["".join(DRAW.choices("abcdefgh", k=DRAW.randint(2, 6))) for _ in range(300)]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def documents(spark, texts):
    return spark.createDataFrame([(k, text, "en", "web", len(text or "")) for k, text in texts.items()], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels for documents 100 to 299, of which those from 200 on shout, and a benchmark with items of 1, 4 and 20 words."""
    path = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame([(k, int(k < 200), 0) for k in range(100, 300)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, "quixotic"), (2, "four words in all"), (3, prose(20, 77))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def labelled():
    return {k: prose(60, k).capitalize() + "." if k < 200 else prose(60, k).upper().replace(" ", "!! ") for k in range(100, 300)}


def kept(stage, spark, folder, texts):
    docs = documents(spark, texts)
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert found.columns == docs.columns
    rows = {r.doc_id: r.text for r in found.collect()}
    assert all(texts[k] == text for k, text in rows.items())
    return set(rows)


def test_quality_stage_rejects_shouting(spark, folder):
    unseen = {1: prose(50, 999).capitalize() + ".", 2: prose(50, 998).upper().replace(" ", "!! ")}
    assert kept("quality classifier", spark, folder, labelled() | unseen) == {1, *range(100, 200)}


def test_exact_stage_keeps_the_first_copy(spark, folder):
    assert kept("exact dedup", spark, folder, {5: "a b", 3: "a \n b", 4: "a c", 7: None, 8: ""}) == {3, 4, 7}


def test_near_stage_keeps_one_of_a_class(spark, folder):
    text = prose(300, 4)
    assert kept("n-gram Jaccard join", spark, folder, {9: text, 2: f"{text} more", 3: prose(300, 5), 4: None, 5: "short"}) == {2, 3, 4, 5}


def test_leak_stage_uses_every_item(spark, folder):
    texts = {1: prose(30, 1), 2: f"a Quixotic {prose(9, 2)}", 3: f"{prose(9, 3)} four words, in all", 4: f"{prose(9, 4)} {' '.join(prose(20, 77).split()[3:13])}", 5: None, 6: "four words"}
    assert kept("benchmark decontamination", spark, folder, texts) == {1, 5, 6}


def test_token_stage_and_whole_run(spark, folder):
    texts = labelled() | {1: prose(80, 1).capitalize() + ".", 2: prose(80, 1).capitalize() + "."}
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        enc = bpe.encoding(f.read())
    assert {r.doc_id for r in rows} == {1, *range(100, 200)}
    assert all(r.token_ids == enc.encode_ordinary(texts[r.doc_id]) for r in rows)


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_no_documents(spark, folder, stage):
    assert dict(corpus_pipeline.STAGES)[stage](spark, documents(spark, {1: "a"}).limit(0), folder).count() == 0
