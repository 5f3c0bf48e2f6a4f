"""Corpus operators against brute-force versions, on small rows made up for the tests.

The rows include nulls, empty and very long texts, repeated rows, ties and
columns whose names the operators use themselves.
"""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from squall.llm import bpe, components, decontamination, exact_dedup, html_extract, language_model, license_scan, quality, repeated_passages, sharding, similarity_join

RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(2, 6))) for _ in range(300)]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(n, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


BASE = prose(300, 1)
TEXTS = [None, "", "   ", "***", "Été 12", BASE, BASE, BASE.replace(" ", "\n\t", 5), BASE + " one more", prose(200, 2), "x" * 50_000, " " * 20_000 + "z",
         prose(20_000, 3), BASE.upper(), "a b", "a  b"] + [prose(40, s) for s in range(10, 20)]


@pytest.fixture(scope="module")
def docs(spark):
    # `score`, `bucket` and `n` clash with names inside the operators.
    return spark.createDataFrame([(i, t, 0.5, "b", i) for i, t in enumerate(TEXTS)], "doc_id long, text string, score double, bucket string, n long").repartition(3).cache()


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_shards(docs):
    rows = sharding.shard_documents(docs, 8).collect()
    assert len(rows) == len(TEXTS)
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(TEXTS)}


def test_jump_hash_moves_only_into_new_shards():
    keys = np.arange(20_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    before = sharding.jump_hash(keys.copy(), 1)
    for n in range(2, 12):
        after = sharding.jump_hash(keys.copy(), n)
        assert ((after == before) | (after == n - 1)).all() and abs((after == n - 1).mean() - 1 / n) < 0.02
        before = after


@pytest.mark.parametrize("capacity", [2, 1000])
def test_exact_copies(docs, capacity):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    groups = collections.defaultdict(list)
    for i, t in enumerate(plain):
        groups[t].append(i)
    rows = exact_dedup.find_copies(docs, capacity=capacity).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.text_digest)) for r in rows} == {
        i: (groups[t][0], len(groups[t]), i == groups[t][0], hashlib.sha256(t.encode()).digest()) for i, t in enumerate(plain)}


def test_directory_splits_overfull_buckets():
    directory = exact_dedup.bucket_directory({0: 50, 1: 60, 2: 1, 3: 1}, 2, 60)
    assert directory == [0, 1, 2, 2]


def test_near_copies(docs):
    def shingles(text):
        words = WORD.findall(lower(text))
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in TEXTS]
    links = {(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    rows = {r.doc_id: r for r in similarity_join.similar_documents(docs).collect()}
    assert len(rows) == len(TEXTS)
    assert all(rows[i].n_links == sum(i in link for link in links) for i in rows)
    assert all((rows[a].class_id == rows[b].class_id) == ((a, b) in links) for a in rows for b in range(a))


def test_dense_group_of_near_copies_is_one_class(spark):
    words = prose(200, 4).split()
    rows = [(k, " ".join(words[:k % 190] + [f"edit{k}"] + words[k % 190:])) for k in range(150)]
    found = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0} and all(r.n_links > 0 for r in found)


@pytest.mark.parametrize("block", [40, 1000])
def test_large_groups_keep_every_link(spark, block):
    # Made-up texts: near copies of one text, some of them twice, and texts that share half of another one.
    words, frame = prose(200, 4).split(), prose(100, 5)
    texts = [" ".join(words[:k % 190] + [f"edit{k}"] * (k % 9) + words[k % 190:]) for k in range(150)] + [f"{frame} {prose(50, 1000 + k)}" for k in range(150)]
    texts += texts[:20]
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    found = similarity_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), recall=0.999999, block=block).collect()
    assert {r.doc_id: r.n_links for r in found} == dict(enumerate(links))
    assert {r.class_id for r in found if not 150 <= r.doc_id < 300} == {0}


@pytest.mark.parametrize("page", [
    "<div class='content no-sidebar'><p>Text</p></div>", "<article class='post category-social'>Text</article>", "<article class='social'>Text</article><p>more</p>",
    "<form><input><p>Text</p><button>Send</button></form>", "<form><div class=menu>Home</div><main>Text<aside>x</aside></main>y</form>",
    "<article>Text</article><div class=comments>a<article>me too</article>b</div>", "<div class=comments>a<article>Text</article>b</div>c"])
def test_page_keeps_its_article(page):
    assert [text for _, text, _ in html_extract.page_blocks(page)] == ["Text"]


def test_style_tree_learns_from_pages_with_an_article(spark):
    # Made-up pages of one host; the last one lacks an article.
    menu, feed = "<div class=top>Home News Sport</div>", "<div class=feed>Read our feed</div>"
    pages = [(k, "http://c.example/", f"{menu}<article><p>{prose(9, k)}</p>{feed}</article>") for k in range(12)] + [(12, "http://c.example/x", f"{menu}<p>{prose(9, 12)}</p>")]
    rows = html_extract.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {k: prose(9, k) for k in range(13)}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in components.components(links).collect()} == {**{k: 0 for k in range(41)}, 100: 100, 101: 100}


def test_benchmark_hits_and_removal(spark, docs):
    items = [(1, " ".join(BASE.split()[20:35])), (2, "été 12"), (3, None), (4, "?!"), (5, " ".join(BASE.split()[30:45])), (5, "a b")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = collections.defaultdict(set)
    for item, text in items:
        words = WORD.findall(lower(text))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[k:k + size])].add(item)
    expected = {}
    for i, text in enumerate(TEXTS):
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(words[k:k + size])]
        if hit:
            expected[i] = (len(hit), found)
    hits = decontamination.find_hits(docs, decontamination.test_grams(benchmark))
    assert {r.doc_id: (r.n_hit, set(r["items"])) for r in hits.collect()} == expected
    assert {r.doc_id for r in decontamination.drop_documents(docs, hits).collect()} == set(range(len(TEXTS))) - set(expected)
    clean = {r.doc_id: r.text for r in decontamination.drop_spans(docs, hits).collect()}
    assert clean[5].split() == BASE.split()[:20] + BASE.split()[45:] and clean[0] is None and clean[9] == TEXTS[9]


def test_quality_learns_shouting(spark, docs):
    good = [(k, prose(60, k).capitalize() + ".") for k in range(100, 200)]
    bad = [(k, prose(60, k).upper().replace(" ", "!! ")) for k in range(200, 300)]
    train = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 200)) for k in range(100, 300)] + [(None, 1), (101, None)], "doc_id long, quality int")
    weights = quality.train(train, labels)
    unseen = spark.createDataFrame([(1, prose(50, 999).capitalize()), (2, prose(50, 998).upper().replace(" ", "!! ")), (3, None), (4, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in quality.score(unseen, weights).collect()}
    assert scores[1] > 0.7 and scores[2] < 0.3 and scores[3] == scores[4] and 0 <= scores[3] <= 1
    assert quality.score(docs, weights, score_column="q").columns == [*docs.columns, "q"]


def test_language_model_counts(spark, docs, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 1000)
    rows = language_model.score_texts(docs, docs["doc_id"] % 3 != 0, docs["doc_id"] % 3 == 1).collect()
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + [None] for t in TEXTS]
    count = collections.Counter(w for i, words in enumerate(tokens) if i % 3 for w in words)
    total = sum(count.values())
    assert len(rows) == len(TEXTS)
    for r in rows:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
        assert np.isclose(r.base_score, sum(np.log10((count[w] + 1) / (total + len(count) + 1)) for w in words))
        assert r.score < 0


def test_token_round_trip(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = bpe.decode_tokens(bpe.encode_texts(docs, ranks), ranks).collect()
    assert {r.doc_id: bytes(r.decoded) for r in rows} == {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    with open(ranks, "rb") as f:
        enc = bpe.encoding(f.read())
    # The library itself refuses the gap of 20,000 spaces in document 11.
    assert all(r.token_ids == enc.encode_ordinary(r.text or "") for r in rows if r.doc_id != 11)


def test_page_text(spark):
    article = "<h1>Title &amp; more</h1><p>First <b>bold</b>\n text<p>Second &lt;x&gt;<div class='comments'>me too</div><script>var a='</p>';</script>"
    shared = "<div class=box>Buy our things today</div>"
    pages = [(1, "http://a.example/1", f"<nav><a>menu</a></nav><article>{article}</article><footer>f</footer>"), (2, None, None), (3, "http://a.example/2", ""),
             *[(10 + k, "http://b.example/", f"<body>{shared}<p>{prose(9, k)}</p></body>") for k in range(6)]]
    rows = {r.page_id: r.text for r in html_extract.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows[1] == "Title & more\nFirst bold text\nSecond <x>" and rows[2] == rows[3] == ""
    assert all(rows[10 + k] == prose(9, k) for k in range(6))


def test_license_notices(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    texts = [None, "", BASE, f"{BASE} {notice} {BASE}", notice, "released UNDER the MIT license", f"{prose(5000, 8)} This work is licensed under the GNU General Public License, version 3."]
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license_id) for r in rows} == {(3, "Apache-2.0"), (4, "Apache-2.0"), (5, "MIT"), (6, "GPL-3.0")}


def test_licenses_of_one_family_are_told_apart(spark):
    # Texts in the usual wording of each license, between made-up words.
    bsd = ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
           "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
           "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
           "documentation and/or other materials provided with the distribution.",
           "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
           "software without specific prior written permission."]
    end = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
    gnu = "it under the terms of the GNU{} General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."
    texts = {"BSD-2-Clause": "\n".join([*bsd[:3], end]), "BSD-3-Clause": "\n".join([*bsd, end]), "GPL-3.0": gnu.format(""), "LGPL-3.0": gnu.format(" Lesser"), "AGPL-3.0": gnu.format(" Affero"),
             "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
                    "copyright notice and this permission notice appear in all copies."}
    numbered = {name: " ".join([bsd[0], *[f"{k}. {text}" for k, text in enumerate(bsd[1:n + 1], 1)], end]) for name, n in (("BSD-2-Clause", 2), ("BSD-3-Clause", 3))}
    rows = [(f"{name} {k}", f"{prose(80, k)} {text} {prose(300, k + 1)}") for k, (name, text) in enumerate([*texts.items(), *numbered.items()])]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.license_id) for r in found) == sorted((name, name.split()[0]) for name, _ in rows)


def test_benchmark_items_of_every_length(spark):
    items = [(n, prose(n, 700 + n)) for n in (1, 2, 3, 5, 9, 10, 14)]
    texts = [(n, f"{prose(6, 800 + n)} zz {text} zz {prose(30, 900 + n)}") for n, text in items] + [(0, "zz"), (99, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    hits = {r.doc_id: (r.n_hit, set(r["items"])) for r in decontamination.find_hits(docs, decontamination.test_grams(spark.createDataFrame(items, "item_id long, text string"))).collect()}
    expected = {}
    for n, text in texts:
        words, hit, found = (text or "").split(), set(), set()
        for item, gram in ((i, t.split()) for i, t in items):
            size = min(10, len(gram))
            for k in range(len(gram) - size + 1):
                at = [j for j in range(len(words) - size + 1) if words[j:j + size] == gram[k:k + size]]
                hit |= {x for j in at for x in range(j, j + size)}
                found |= {item} if at else set()
        if hit:
            expected[n] = (len(hit), found)
    assert hits == expected


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (sharding.shard_documents(none, 8), exact_dedup.find_copies(none), similarity_join.similar_documents(none), bpe.encode_texts(none, ranks),
                   license_scan.scan_licenses(none), decontamination.find_hits(docs, decontamination.test_grams(benchmark)),
                   language_model.score_texts(none, none["doc_id"] > 0, none["doc_id"] > 1)):
        assert result.count() == 0


def test_repeated_passages(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", 3000)
    passage = prose(70, 50)
    texts = [*TEXTS[:10], "y" * 450, prose(30, 51) + passage + prose(30, 52), passage[:230] + prose(30, 53), prose(20, 54) + passage[100:] + "é", passage[:199], passage * 2]
    windows = collections.Counter(t[k:k + 200] for t in ((x or "").encode() for x in texts) for k in range(len(t) - 199))
    rows = {r.doc_id: r for r in repeated_passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate((x or "").encode() for x in texts):
        gone = set()
        for k in range(len(text) - 199):
            if windows[text[k:k + 200]] > 1:
                gone |= set(range(k, k + 200))
        spans = sum(k not in gone and k + 1 in gone for k in range(-1, len(text)))
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans) == (len(text), len(gone), spans)
        assert bytes(rows[i].kept) == bytes(b for k, b in enumerate(text) if k not in gone)


def test_pairs_at_the_bound_are_found(spark):
    # 90 shingles each, 80 of them shared: a similarity of exactly 0.8, where most pairs get lost if any do.
    def pair(n):
        words = [f"w{n}x{k}" for k in range(94)]
        return [(2 * n, " ".join(words)), (2 * n + 1, " ".join(words[:84] + [f"v{n}x{k}" for k in range(10)]))]

    docs = spark.createDataFrame([row for n in range(3000) for row in pair(n)], "doc_id long, text string")
    found = similarity_join.similar_documents(docs).where("n_links = 1 AND class_id = doc_id - doc_id % 2").count()
    assert found >= 2 * 3000 * similarity_join.RECALL
