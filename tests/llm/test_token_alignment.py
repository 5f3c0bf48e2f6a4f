"""Alignment of two tokenizers against a plain version over made-up texts."""

import collections
import os

import numpy as np
import pytest
import sentencepiece

from squall.llm import bpe, token_alignment

TEXTS = [None, "", "a", " ", "the quick brown fox", "the quick brown fox", "  two  spaces \n\n", "Füße über 日本語 😀 déjà", "x" * 3000, "1234567 + 89", "<s> a </s>",
         "▁ changed by one tokenizer", "internationalisation of unbelievable antidisestablishmentarianism " * 40]
FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def spans(ids, texts):
    at, found = 0, []
    for token in ids:
        found.append((at, at + len(texts[token]), token))
        at += len(texts[token])
    return found


def expected():
    contents = [open(path, "rb").read() for path in FILES]
    first_texts, second_texts = token_alignment.rank_bytes(contents[0]), token_alignment.piece_bytes(contents[1])
    encode = bpe.encoding(contents[0]).encode_ordinary
    pieces = sentencepiece.SentencePieceProcessor(model_proto=contents[1])
    aligned = []
    for text in TEXTS:
        a, b = (spans(encode(f" {text}"), first_texts), spans(pieces.encode(text), second_texts)) if text else ([], [])
        if text and b"".join(second_texts[t] for *_, t in b) != f" {text}".encode():
            a, b = [], []
        cuts = sorted({0} | {x[1] for x in a} & {x[1] for x in b})
        groups = [[[t for start, end, t in side if low <= start < high] for side in (a, b)] for low, high in zip(cuts, cuts[1:])]
        aligned.append((a, b, groups, [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]))
    counts = collections.Counter(link for *_, links in aligned for link in links)
    best = collections.Counter()
    for (_, second), n in counts.items():
        best[second] = max(best[second], n)
    return {k: (len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)) for k, (a, b, groups, links) in enumerate(aligned)}


@pytest.mark.parametrize("turn_pairs", [1 << 23, 40])
def test_alignment(spark, monkeypatch, turn_pairs):
    monkeypatch.setattr(token_alignment, "TURN_PAIRS", turn_pairs)
    # `place` clashes with a name inside the operator.
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(TEXTS)], "doc_id long, text string, place int").repartition(3)
    rows = token_alignment.align_tokens(docs, *FILES).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected() and len(rows) == len(TEXTS)


def test_groups_begin_at_shared_ends():
    draw = np.random.default_rng(1)
    for _ in range(300):
        rows, first, second, base = [0], [], [], 0
        for _ in range(draw.integers(1, 5)):
            size = int(draw.integers(0, 40))
            if size:
                first += [base + x for x in sorted({*draw.integers(1, size + 1, 8).tolist(), size})]
                second += [base + x for x in sorted({*draw.integers(1, size + 1, 8).tolist(), size})]
            base += size
            rows.append(len(first))
        found = token_alignment.group_starts(np.array(first, dtype=np.int64), np.array(second, dtype=np.int64), np.array(rows))
        assert found.tolist() == [k for k in range(len(first)) if k == 0 or first[k - 1] in second]


def test_no_documents(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
