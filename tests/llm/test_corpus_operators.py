"""Corpus operators on small tables built here; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash

from tessera.llm import (byte_bpe, decontamination, language_id, license_scan, line_dedup, quality_rules, simhash,
                         substring_dedup, token_store, toxicity)
from tessera.llm.components import connected_components

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = [f"{a}{b}" for a in "ka lo mi ru té".split() for b in "na po si vu".split()]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, shared passages and lines, a null, empty, blank and a long text, and clashing columns."""
    shared, line = prose(99, 40), "  A Line that Many of the Documents Here Repeat Word for Word "
    texts = [prose(i, 60) for i in range(6)]
    texts += [f"{prose(10 + i, 20)}\n{line.upper() if i % 2 else line}\n{shared if i < 4 else ''}" for i in range(7)]
    texts += [texts[0], texts[0], texts[1] + " more", None, "", " \n\t", "x", prose(50, 5000), "one two\none two\n\none two"]
    rows = [(i, t, "host", "theirs", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, fingerprint string, n_words int").repartition(4)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


OPERATORS = {
    "lines": line_dedup.dedup_lines,
    "passages": substring_dedup.dedup_substrings,
    "quality": quality_rules.judge,
    "near": simhash.near_duplicates,
    "licences": license_scan.scan_licenses,
    "encode": lambda d: byte_bpe.decode(byte_bpe.encode(d, RANKS), RANKS),
    "toxicity": lambda d: toxicity.score(d, toxicity.ToxicityModel({})),
    "language": lambda d: language_id.identify(d, {}),
    "items": lambda d: decontamination.find_items(d, d.selectExpr("doc_id item_id", "text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document_and_empty_tables(documents, name):
    out = OPERATORS[name](documents)
    assert len(set(out.columns)) == len(out.columns)
    assert sorted(r.doc_id for r in out.select("doc_id").collect()) == sorted(texts_of(documents))
    assert OPERATORS[name](documents.limit(0)).count() == 0


def test_repeated_lines_stay_in_the_last_document(documents):
    def key(line):
        return line.strip(" \t\n\v\f\r").lower()

    texts, held = texts_of(documents), {}
    for i, text in texts.items():
        for k in {key(x) for x in text.split("\n")}:
            held.setdefault(k, set()).add(i)
    for r in line_dedup.dedup_lines(documents).collect():
        lines = texts[r.doc_id].split("\n")
        kept = [x for x in lines if not (len(key(x)) >= 40 and len(held[key(x)]) >= 5 and max(held[key(x)]) != r.doc_id)]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_passages_stay_in_the_first_document(documents, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 500)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 2000)
    words, first = {i: t.split() for i, t in texts_of(documents).items()}, {}
    for i in sorted(words):
        for a in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][a:a + 13]), i)
    removed = 0
    for r in substring_dedup.dedup_substrings(documents).collect():
        own = words[r.doc_id]
        gone = {j for a in range(len(own) - 12) if first[tuple(own[a:a + 13])] < r.doc_id for j in range(a, a + 13)}
        assert r.text == " ".join(w for j, w in enumerate(own) if j not in gone)
        assert (r.n_words, r.n_removed) == (len(own), len(gone))
        removed += len(gone)
    assert removed > 200


def test_items_are_found_and_cut(spark):
    item = prose(7, 30)
    docs = spark.createDataFrame([(1, "Ä start, " + item.upper().replace("É", "é") + " end"), (2, item.replace(" ", " x ")),
                                  (3, "why, TINY item?"), (4, None)], "doc_id int, text string")
    items = spark.createDataFrame([("b", item), ("a", item), ("s", "tiny Item"), ("n", None), (None, "why")], "item_id string, text string")
    found = decontamination.find_items(docs, items).withColumn("cut", decontamination.cut_spans())
    rows = {r.doc_id: r for r in found.withColumn("bad", decontamination.is_contaminated()).collect()}
    assert [(rows[i].n_words, rows[i].n_hit, rows[i]["items"], rows[i].bad) for i in (1, 2, 3, 4)] == [
        (33, 30, ["a", "b"], True), (59, 0, [], False), (3, 2, ["s"], True), (0, 0, [], False)]
    assert rows[1].cut == "Ä start,  end" and rows[3].cut == "why, ?" and rows[4].cut == ""


def test_encoding_equals_the_library_and_round_trips():
    ranks = byte_bpe.read_ranks(RANKS)
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.Encoder(byte_bpe.PerfectHash(ranks), ranks)
    letters, pick = "ab'stré 　\xa0\x1c\x85\n\t  9½.,!日語🙂' ", random.Random(3)
    for _ in range(3000):
        text = "".join(pick.choices(letters, k=pick.randint(0, 30)))
        ids = np.frombuffer(encoder.encode(text), "<i4").tolist()
        assert ids == library.encode_ordinary(text) and library.decode(ids) == text


def test_wavelet_matrix_answers_like_a_list():
    ids = random.Random(1).choices([0, 1, 2, 700, 50_000], k=2000)
    matrix = token_store.WaveletMatrix.build(np.array(ids, np.uint32))
    assert matrix.to_ids().tolist() == ids and [matrix.access(i) for i in range(0, 2000, 9)] == ids[::9]
    for value in (0, 700, 50_000, 3, 99_999):
        places = [i for i, x in enumerate(ids) if x == value]
        assert matrix.rank(value, 777) == sum(p < 777 for p in places)
        assert [matrix.select(value, k) for k in range(0, len(places), 40)] == places[::40]


def test_token_files_keep_order_and_offsets(spark, documents, scratch):
    token_store.write_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), scratch + "/t", 2)
    start = 0
    for r in token_store.read_tokens(spark, scratch + "/t").orderBy("doc_id").collect():
        assert r.start == start and r.n_tokens == len(r.token_ids) // 4 and r.token_ids[-4:] == b"\x02\0\0\0"
        start += r.n_tokens


def test_stored_tokens_are_counted_found_and_fetched(spark, documents, scratch):
    token_store.write_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), scratch + "/t", 2)
    rows = token_store.read_tokens(spark, scratch + "/t").orderBy("start").collect()
    ids = np.frombuffer(b"".join(r.token_ids for r in rows), "<u4").tolist()
    for value in (2, ids[0], 49_999_999):
        places = [i for i, x in enumerate(ids) if x == value]
        assert token_store.count_token(spark, scratch + "/t", value) == len(places)
        assert sorted(r.position for r in token_store.find_token(spark, scratch + "/t", value).collect()) == places
    some = token_store.tokens_between(spark, scratch + "/t", 250, 900).collect()
    assert sorted(map(tuple, some)) == list(enumerate(ids))[250:900]


def test_near_duplicates_equal_all_pairs(documents):
    marks = {i: simhash.fingerprint(t) for i, t in texts_of(documents).items()}
    text = "the quick Brown fox jumps"
    codes = [xxhash.xxh64_intdigest(x, 42) for x in ("the quick brown", "quick brown fox", "brown fox jumps")]
    assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > 3)
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            group[a] = min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(documents).collect()} == group


def test_links_reach_every_fingerprint_within_two_bits(spark):
    pick = random.Random(5)
    base = [pick.getrandbits(64) for _ in range(40)]
    values = base + [b ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64) for b in base]
    rows = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    roots = {r.node: r.root for r in connected_components(simhash.fingerprint_links(spark.createDataFrame(rows, "fingerprint long"))).collect()}
    assert all(roots.get(a[0], a[0]) == roots.get(b[0], b[0]) for a, b in zip(rows, rows[40:]))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {i: 0 for i in range(1, 61)} | {101: 100}


def test_quality_measures_equal_plain_python(documents):
    texts = texts_of(documents)
    for r in quality_rules.judge(documents).collect():
        text, words = texts[r.doc_id], texts[r.doc_id].split()
        lines = [x for x in text.split("\n") if x.strip()]
        runs = Counter(tuple(words[a:a + 8]) for a in range(len(words) - 7))
        again = {j for a in range(len(words) - 7) if runs[tuple(words[a:a + 8])] > 1 for j in range(a, a + 8)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))


def test_a_host_of_failures_loses_its_good_documents(spark):
    rows = [(i, prose(i, 50) if i % 20 == 0 or i < 200 else "short", "bad" if i >= 200 else f"good{i % 4}") for i in range(400)]
    kept = quality_rules.judge(spark.createDataFrame(rows, "doc_id int, text string, source string")).where("kept")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(200))


def test_licence_notices(spark):
    text = "intro licensed under the APACHE license version 2.0 and more. Released under the MIT License.\nReleased under the MIT License"
    docs = spark.createDataFrame([(1, text), (2, "the license of the version under it"), (3, None)], "doc_id int, text string")
    found = {r.doc_id: [(n.license, n.first_word, n.coverage) for n in r.notices] for r in license_scan.scan_licenses(docs).collect()}
    assert found == {1: [("Apache-2.0", 1, 1.0), ("MIT", 11, 1.0), ("MIT", 16, 1.0)], 2: [], 3: []}
    assert license_scan.align(list("abcxde"), list("acbde")) in ([(0, 0), (1, 2), (4, 3), (5, 4)], [(0, 0), (2, 1), (4, 3), (5, 4)])


@pytest.mark.parametrize("licence, text", [
    ("GPL-3.0", "Foo is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as "
                "published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation; version 2 of the License."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or <br> modify it under the terms of the GNU Lesser General "
                 "Public <br> License as published by the Free Software Foundation; either <br> version 2.1 of the License, or (at your "
                 "option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
                 "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-SA-3.0", "licensed under the Creative Commons Attribution-Noncommercial-Share Alike 3.0 Unported License"),
    ("CC-BY-ND-4.0", "Text is licensed under CC BY-ND 4.0"),
    ("CC0-1.0", "To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to Foo."),
    ("Apache-2.0", "The ASF licenses this file to You under the Apache License, Version 2.0 (the License)"),
    ("MIT", "Released last year, with all of its data, under the terms of the MIT license"),
    ("BSD", "Released under the BSD License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License (GPL), version 3"),
    ("GPL", "It is licensed under the GNU General Public License. See section 3."),
    ("All-rights-reserved", "(c) 2020 Foo. All Rights Reserved."),
    (None, "The film was released under the label of the MIT press. General software of the public is free to license."),
])
def test_common_licence_wordings(licence, text):
    hashes = license_scan.find_words(pa.array([text]), license_scan.GAPS, fold=True).hashes()
    scanner = license_scan.Scanner(license_scan.TEMPLATES, 0.8)
    assert [n[0] for n in scanner.scan(hashes, scanner.candidates(hashes))] == ([licence] if licence else [])


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, prose(i, 30) + (" you grobnik, " if i % 3 == 0 else " ") + prose(i + 500, 30), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.train(docs.where("doc_id < 200"))
    scored = toxicity.score(docs.where("doc_id >= 200"), model).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored) and "grobnik" in model.insults


def test_languages_on_held_out_texts(spark):
    sources = {"aa": "kalo miru tena sovi", "bb": "strng pflckt wrmst grbl"}
    rows = [(i, " ".join(random.Random(i).choices(re.findall("..", s.replace(" ", "")), k=80)), lang)
            for i in range(60) for lang, s in sources.items()] + [(99, "12 …", None), (98, None, "aa")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    got = language_id.identify(docs.where("doc_id >= 40"), language_id.train(docs.where("doc_id < 40"))).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 90 else "und") and 0 <= r.score <= 1 for r in got)


@pytest.mark.parametrize("most", [400_000, 6])
def test_rare_characters_count_in_large_texts(spark, monkeypatch, most):
    monkeypatch.setattr(language_id, "MOST_GRAMS", most)
    rows = [("kalo miru " * 50_000, "aa"), ("tenz kali", "aa")]
    model, _ = language_id.train(spark.createDataFrame(rows, "text string, lang string"))["aa"]

    def code(text):
        return sum(ord(c) << 16 * i for i, c in enumerate(reversed(text)))

    assert (code("tenz") in model.grams[3].tolist()) == (most > 6)
    letters = sorted({c for text, _ in rows for c in text})
    assert model.floor == 1 / (len(letters) + 1)
    for context in ("   ", "kal", "ten", "xyz"):
        p = np.exp(model.log_probability(np.array([code(context + c) for c in [*letters, "?"]], np.uint64)))
        assert abs(p.sum() - 1) < 1e-9


def test_threats_are_aimed_from_both_sides():
    """Invented clauses, as word classes."""
    read, threat, target, negation = toxicity.read_clause, toxicity.THREAT, toxicity.TARGET, toxicity.NEGATION
    assert read([threat, 0, target]) == read([target, 0, threat]) != read([threat, 0, 0])
    assert read([threat, negation]) == read([threat]) != read([negation, threat])
    assert read([0, target]) == []


def test_a_sample_of_labels_is_bounded(spark):
    labels = spark.range(5000).selectExpr("id doc_id", "0 toxic")
    assert toxicity.sample_labels(labels, rows=9000).count() == 5000
    assert 800 < toxicity.sample_labels(labels, rows=1000).count() < 1200
    assert toxicity.sample_labels(labels.where("doc_id < 0")).count() == 0


def test_words_are_merged_once_whatever_follows_them(monkeypatch):
    ranks = byte_bpe.read_ranks(RANKS)
    encoder = byte_bpe.Encoder(byte_bpe.PerfectHash(ranks), ranks)
    merged, merge = [], byte_bpe.merge_bytes
    monkeypatch.setattr(byte_bpe, "merge_bytes", lambda piece, ranks: merged.append(piece) or merge(piece, ranks))
    text = " zqxwvut, zqxwvut. zqxwvut's zqxwvut"  # a word made up for the test
    ids = np.frombuffer(encoder.encode(text), "<i4").tolist()
    assert merged.count(b" zqxwvut") == 1
    assert ids == [i for piece in byte_bpe.PRE_TOKEN.findall(text) for i in merge(piece.encode(), ranks)]


def test_toxicity_weights_settle_where_the_built_in_ones_are_far_off():
    """Most texts with the outcome are harmless, though its built-in weight makes all of them certain to be toxic."""
    x = np.c_[np.ones(4000), np.repeat([0.0, 6.0], [2000, 2000])]
    y = np.r_[np.zeros(2000), np.arange(2000) % 10 == 0].astype(float)
    w = toxicity.fit_weights(x, y, np.array([-3.0, 3.0]))
    assert abs(1 / (1 + np.exp(-(w[0] + 6 * w[1]))) - 0.1) < 0.01
    assert 1 / (1 + np.exp(-w[0])) < 0.01


def test_library_encoder_learns_a_word_once_and_equals_the_library():
    """Words are remembered without their punctuation and encoded many at once, also by a tokenizer that changes texts."""
    from tokenizers import normalizers

    encoder = token_store.LibraryEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode([" lamp, lamp. lamp; lamp"])
    assert [w for w in encoder if "lamp" in w] == [" lamp"]
    parts = [*"aZéßx²5٣_'.,! \n\t×÷ЖǅÉ中😀\"", "  ", "'s", "'ll", " the", " lamp", "<|endoftext|>"]
    chosen = random.Random(3)
    texts = ["".join(chosen.choices(parts, k=chosen.randrange(40))) for _ in range(3000)]
    for normalizer in (None, normalizers.Replace("a", "zzz")):
        if normalizer:
            encoder.clear()
            encoder.tokenizer.normalizer = normalizer
        want = [np.array(x.ids, "<u4").tobytes() for x in encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        assert encoder.encode(texts) == want
