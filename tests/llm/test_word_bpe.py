"""BPE with word ends against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from squall.llm import word_bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DRAW = random.Random(2)
TEXTS = [None, "", " \n\t", "It's THE end.", "It's THE end.", "a</w>b </w>", "<|endoftext|>Two<|startoftext|> <|end", "Ünïcödé ΑΣ Σας İstanbul 日本語 😀", "été", "x" * 5000, "ab" * 5000 + "!",
         *("".join(DRAW.choices("abcdeilnorst' ABC09.,!<|>/w\n", k=DRAW.randint(1, 200))) for _ in range(300))]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_round_trip(spark, library):
    docs = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(TEXTS)], "doc_id long, text string, token_ids string").repartition(3)
    rows = word_bpe.decode_tokens(word_bpe.encode_texts(docs, FILE), FILE).collect()
    ids = {k: library.encode(text or "", add_special_tokens=False).ids for k, text in enumerate(TEXTS)}
    assert {r.doc_id: word_bpe.np.frombuffer(r.token_ids, dtype="<u4").tolist() for r in rows} == ids
    assert {r.doc_id: r.decoded for r in rows} == {k: library.decode(x, skip_special_tokens=False) for k, x in ids.items()}


def test_words_are_forgotten_when_full(monkeypatch, library):
    monkeypatch.setattr(word_bpe, "REMEMBERED", 5)
    with open(FILE, "rb") as f:
        found = word_bpe.WordEncoder(f.read())
    text = " ".join(t for t in TEXTS[12:] if t)
    assert word_bpe.np.frombuffer(found.encode(text), dtype="<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(found.ids) <= 5


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert word_bpe.decode_tokens(word_bpe.encode_texts(none, FILE), FILE).count() == 0
