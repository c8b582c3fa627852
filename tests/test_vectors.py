"""Blocked exact search and MMR re-ranking."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tessera.operators.vectors import exact_top_k, mmr_rerank, top_k_lists

from conftest import rows_of, sf_dir


def test_small_blocks_equal_one_block(spark):
    root = sf_dir("sf0.01")
    emp = spark.read.parquet(f"{root}/employees.parquet")
    crs = spark.read.parquet(f"{root}/courses.parquet")
    one = exact_top_k(emp, crs, 7, ["employee_id"], "embedding", "course_id", "embedding")
    many = exact_top_k(emp, crs, 7, ["employee_id"], "embedding", "course_id", "embedding",
                       item_block=9, query_block=13)
    assert rows_of(one) == rows_of(many)


def test_ties_break_on_item_id(spark):
    q = spark.createDataFrame([(1, [1.0, 0.0])], "q int, v array<double>")
    items = spark.createDataFrame([("b", [2.0, 0.0]), ("a", [1.0, 0.0]), ("c", [0.0, 1.0]), ("z", [0.0, 0.0])],
                                  "i string, v array<double>")
    got = exact_top_k(q, items, 4, ["q"], "v", "i", "v").orderBy("rank").collect()
    assert [r["i"] for r in got] == ["a", "b", "c", "z"]
    assert [r["similarity"] for r in got] == [1.0, 1.0, 0.0, 0.0]


def test_lists_equal_plain_ranking(spark):
    """One row per query with its items' columns, also for many copies of a vector and several item tiles."""
    rng = np.random.default_rng(5)
    vecs = rng.normal(size=(6000, 4))
    vecs[100:3000] = vecs[0]
    names = [f"i{n:04d}" for n in range(len(vecs))]
    items = spark.createDataFrame(pd.DataFrame({"i": names, "n": range(len(vecs)), "v": vecs.tolist()}), "i string, n long, v array<double>")
    asked = [vecs[0].tolist(), *rng.normal(size=(20, 4)).tolist()]
    queries = spark.createDataFrame(list(enumerate(asked)), "q int, w array<double>")
    for block in (10_000, 700):
        got = top_k_lists(queries, items, 15, ["q"], "w", "i", "v", item_cols=["n"], item_block=block).collect()
        assert len(got) == len(asked)
        for row in got:
            w = np.asarray(asked[row.q])
            sims = np.round(vecs @ w / (np.linalg.norm(vecs, axis=1) * np.linalg.norm(w)), 10)
            assert [f.n for f in row.found] == np.lexsort((np.arange(len(vecs)), -sims))[:15].tolist()


def test_lists_lose_items_that_share_no_value(spark):
    """The best 20 items are found first; then those without a common value go, and the first 4 of the rest stay."""
    rng = np.random.default_rng(8)
    names = [f"v{n}" for n in range(70)]

    def lists(n):
        some = [[names[i] for i in rng.integers(0, 70, size=rng.integers(0, 25))] for _ in range(n)]
        return [None, [None, "v1"], *some[2:]]

    vecs, asked, item_values, own = rng.normal(size=(90, 4)), rng.normal(size=(30, 4)), lists(90), lists(30)
    items = spark.createDataFrame([(n, v.tolist(), t) for n, (v, t) in enumerate(zip(vecs, item_values))], "i int, v array<double>, t array<string>")
    queries = spark.createDataFrame([(q, v.tolist(), o) for q, (v, o) in enumerate(zip(asked, own))], "q int, v array<double>, o array<string>")
    for block, keep in ((1000, 4), (1000, None), (40, 4), (40, None)):
        got = top_k_lists(queries, items, 20, ["q", "o"], "v", "i", "v", item_cols=["t"], item_block=block, shared=("o", "t"), keep=keep)
        found = {row.q: [f.i for f in row.found] for row in got.collect()}
        for q, values in enumerate(own):
            best = np.argsort(-(vecs @ asked[q]) / np.linalg.norm(vecs, axis=1))[:20].tolist()
            fit = [i for i in best if not values or (set(item_values[i] or []) & set(values)) - {None}]
            assert found[q] == fit[:keep]


def test_ways_towards_named_vectors(spark):
    """Every query is asked once for each vector of its length, though only the queries themselves are shuffled."""
    rng = np.random.default_rng(3)
    own, goals, vecs = rng.normal(size=(30, 4)), rng.normal(size=(3, 4)), rng.normal(size=(90, 4))
    queries = spark.createDataFrame([(q, v.tolist()) for q, v in enumerate(own)], "q int, v array<double>")
    items = spark.createDataFrame([(f"i{n:02d}", v.tolist()) for n, v in enumerate(vecs)], "i string, v array<double>")
    towards = [*((f"g{n}", g.tolist()) for n, g in enumerate(goals)), ("other length", [1.0])]
    for block in (1000, 40):
        got = top_k_lists(queries, items, 5, ["q"], "v", "i", "v", item_block=block, towards=towards).collect()
        assert len(got) == 90
        for row in got:
            way = goals[int(row.towards[1:])] - own[row.q]
            sims = vecs @ way / np.linalg.norm(vecs, axis=1)
            assert [f.i for f in row.found] == [f"i{n:02d}" for n in np.argsort(-sims)[:5]]


def test_mmr_example(spark):
    # A and B point the same way, C is orthogonal to A.
    pool = spark.createDataFrame(
        [(1, "A", [1.0, 0.0], 1, 0.9), (1, "B", [1.0, 0.0], 2, 0.85), (1, "C", [0.0, 1.0], 3, 0.5)],
        "q int, i string, v array<double>, ord int, sim double")
    got = mmr_rerank(pool, "q", "i", "v", "ord", "sim", 0.5, 10).orderBy("rank").collect()
    assert [r["i"] for r in got] == ["A", "C", "B"]


def brute_mmr(ids, vecs, rel, lam, k):
    V = np.asarray(vecs, dtype=float)
    n = np.linalg.norm(V, axis=1)

    def cos(a, b):
        return 0.0 if n[a] == 0 or n[b] == 0 else float(V[a] @ V[b] / (n[a] * n[b]))

    picked, free = [0], list(range(1, len(ids)))
    while len(picked) < min(k, len(ids)) and free:
        best, best_score = None, -np.inf
        for c in free:
            score = (1 - lam) * rel[c] - lam * max(cos(c, p) for p in picked)
            if score > best_score:
                best, best_score = c, score
        picked.append(best)
        free.remove(best)
    return [ids[p] for p in picked]


def test_mmr_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for q in range(5):
        n = int(rng.integers(1, 30))
        rel = np.sort(rng.random(n))[::-1]
        for j in range(n):
            rows.append((q, f"i{j:03d}", rng.normal(size=4).round(3).tolist(), j + 1, float(rel[j])))
    pdf = pd.DataFrame(rows, columns=["q", "i", "v", "ord", "sim"])
    pool = spark.createDataFrame(pdf, "q int, i string, v array<double>, ord int, sim double")
    got = mmr_rerank(pool, "q", "i", "v", "ord", "sim", 0.3, 10).toPandas()
    for q, g in pdf.groupby("q"):
        want = brute_mmr(g.i.tolist(), g.v.tolist(), g.sim.to_numpy(), 0.3, 10)
        assert got[got.q == q].sort_values("rank").i.tolist() == want


def test_mmr_takes_search_results_without_a_shuffle(spark):
    """Lists of candidates, also of several vector lengths and empty ones, are re-ranked where they are."""
    rng = np.random.default_rng(4)
    pools = []
    for q in range(300):
        n, length = int(rng.integers(0, 15)), 3 + q % 2
        sims = np.sort(rng.random(n))[::-1]
        pools.append((q, [(f"i{j:02d}", rng.normal(size=length).round(3).tolist(), float(s)) for j, s in enumerate(sims)]))
    lists = spark.createDataFrame(pools, "q int, found array<struct<i:string,v:array<double>,sim:double>>")
    got = mmr_rerank(lists, "q", "i", "v", None, "sim", 0.4, 6)
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    rows = got.toPandas()
    for q, found in pools:
        want = brute_mmr([x[0] for x in found], [x[1] for x in found], [x[2] for x in found], 0.4, 6) if found else []
        assert rows[rows.q == q].sort_values("rank").i.tolist() == want
