"""Manifests, spelling variants and weighted fingerprints against plain versions; all rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle, spelling, weighted_sampling


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.fixture(scope="module")
def rows(spark):
    """One large tree, one of a single row, one without a name; null ids, repeated rows and clashing columns."""
    data = [(i, "big", f"text {i}") for i in range(1300)] + [(7, "one", "alone"), (None, None, None), (3, None, ""), (3, None, ""), (None, "big", "x")]
    return spark.createDataFrame([(*r, "theirs", 1) for r in data], "doc_id long, lang string, text string, root string, size int").repartition(5)


def test_row_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(12, None, "é", "")], "a int, b string, c string, d string").select(merkle.row_digest("a", "b", "c", "d")).first()[0]
    assert row == digest("2:12-2:é0:")


def test_manifest_equals_whole_trees(rows):
    leaves = rows.withColumn("leaf", merkle.row_digest("doc_id", "lang", "text"))
    changed = F.when(F.col("doc_id") % 5 == 0, F.lit("f" * 64)).otherwise(F.col("leaf"))
    got = merkle.prove(leaves.withColumn("received", changed), presented="received", siblings=True).collect()
    assert len(got) == 1305
    plain = {}
    for r in leaves.collect():
        plain.setdefault(r.lang, []).append((r.doc_id is not None, r.doc_id or 0, r.leaf))
    subroots = {lang: tree_root([leaf for *_, leaf in sorted(nodes)]) for lang, nodes in plain.items()}
    root = tree_root([subroots[lang] for lang in (None, "big", "one")])
    assert {r.root for r in got} == {root} and {r.subroot for r in got} == set(subroots.values())
    for r in got:
        assert merkle.fold(r.leaf, r.before, r.after) == root
        assert r.proof_sha256 == digest("".join(a + b for a, b in zip(r.before, r.after)))
        assert r.verified == (r.doc_id is None or r.doc_id % 5 != 0) == (r.folded_root == root)


def test_manifest_of_one_row_and_of_none(rows):
    leaves = rows.withColumn("leaf", merkle.row_digest("text"))
    one = merkle.prove(leaves.where("lang = 'one'")).collect()
    assert [(r.leaf, r.subroot, r.root, r.verified) for r in one] == [(digest("5:alone"),) * 3 + (True,)]
    assert merkle.prove(leaves.where("lang = 'none'")).collect() == []


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_all_comparisons(spark):
    draw = random.Random(5)
    words = {"".join(draw.choices("aabé", k=draw.randint(2, 7))): draw.randint(1, 60) for _ in range(700)}
    table = spark.createDataFrame([(w, n, 0) for w, n in words.items()] + [(None, 4, 0), ("", 2, 0)], "word string, n long, root int")
    got = {r.word: r for r in spelling.variants(table, shard_words=90).collect()}
    assert set(got) == set(words)
    form = {}
    for word, n in words.items():
        near = [w for w in words if one_letter_apart(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        if best and words[best] >= 2 * n:
            form[word] = best
        assert (got[word].n_near, got[word].form) == (len(near), form.get(word)), word
    for word in words:
        last = word
        while last in form:
            last = form[last]
        assert (got[word].root, got[word].form_n) == (last, words.get(form.get(word)))


def test_words_are_counted_whole(spark):
    texts = ["Étude étude ÉTUDE Letters letters-LETTERS", "letters, abcd abcd abcd abcd", None, "", "étude " * 5000]
    docs = spark.createDataFrame([(t, "theirs") for t in texts], "text string, word string").repartition(3)
    # Only A to Z change case: the capital accented letter is another word.
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == {"étude": 5001, "letters": 4}
    assert spelling.variants(spelling.count_words(docs.where("text = ''"))).collect() == []


def test_fingerprints_estimate_weighted_similarity(spark):
    draw = random.Random(3)
    pairs = []
    for share in (0, 30, 60, 90):
        one = [f"w{draw.randint(0, 60)}" for _ in range(100)]
        pairs += [(share, " ".join(one), " ".join(draw.sample(one, share) + [f"v{draw.randint(0, 60)}" for _ in range(100 - share)]))]
    sides = spark.createDataFrame([(k, side, t) for k, *both in pairs for side, t in enumerate(both)], "k int, side int, text string")
    made = {(r.k, r.side): r.samples for r in weighted_sampling.fingerprints(sides, ["k", "side"], entries=400).collect()}
    for k, one, other in pairs:
        a, b = Counter(one.split()), Counter(other.split())
        truth = sum((a & b).values()) / sum((a | b).values())
        same = sum(x == y for x, y in zip(made[k, 0], made[k, 1])) / 400
        assert abs(same - truth) < 0.1, (k, same, truth)


def test_fingerprints_of_odd_texts(spark):
    texts = ["b a\ta", " a b a\n", None, "", " \n", "x", "the " * 60000]
    docs = spark.createDataFrame([(i, t, "theirs") for i, t in enumerate(texts)] + [(None, "a a b", "")], "doc_id long, text string, samples string")
    made = weighted_sampling.fingerprints(docs, ["doc_id"])
    prints = {r.doc_id: r.p for r in made.select("doc_id", weighted_sampling.as_text("samples").alias("p")).collect()}
    assert len(prints) == 8 and all(len(p) == 8 * weighted_sampling.ENTRIES for p in prints.values())
    assert prints[0] == prints[1] == prints[None] and prints[2] == prints[3] == prints[4] and len(set(prints.values())) == 4
    near = made.alias("a").join(made.alias("b"), F.expr("a.doc_id = 0 AND b.doc_id IN (1, 5)"))
    assert [r[0] for r in near.orderBy("b.doc_id").select(weighted_sampling.likeness("a.samples", "b.samples")).collect()] == [1.0, 0.0]
    assert weighted_sampling.fingerprints(docs.where("doc_id > 99"), ["doc_id"]).collect() == []
