"""Stages of the corpus pipeline on small tables; all texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def words(name: str, n: int) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


def test_long_documents_lose_the_passages_of_items(spark, scratch):
    item = words("item", 15)
    spark.createDataFrame([("b", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    long = f"{words('é', 300)} {item}. {words('b', 300)}"
    rows = [(1, long, len(long)), (2, f"short {item}", 99), (3, "clean text", 10), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    cut = long.replace(item, "")
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect())) == [(1, cut, len(cut)), (3, "clean text", 10), (4, None, None)]


def test_one_copy_stays_whatever_the_ids(spark):
    a, b, c = (words(x, 60) for x in "abc")
    rows = [(None, a), (None, a), (3, b), (3, b), (None, b), (7, b), (None, c), (9, c), (3, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == sorted(
        [(None, a), (3, b), (9, c), (3, "another text")], key=lambda r: r[1])


def test_rules_and_lines_leave_own_columns_alone(spark):
    line = words("a line that many documents repeat", 3)
    rows = [(i, f"{words(f'w{i}x', 40)}\n{line}", "host", 0, -7, -8) for i in range(6)]
    rows += [(6, "too short", "host", 9, -7, -8), (7, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, n_words int, n_lines int").repartition(3)
    good = corpus_pipeline.drop_poor(spark, docs, "")
    assert good.schema == docs.schema
    assert sorted(map(tuple, good.collect())) == rows[:6]
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert kept.schema == docs.schema
    # The largest id keeps the line.
    cut = [r[1] if r[0] == 5 else r[1].split("\n")[0] for r in rows[:6]]
    assert sorted(map(tuple, kept.where("doc_id < 6").collect())) == [(i, t, "host", len(t), -7, -8) for i, t in enumerate(cut)]


def test_all_stages_in_order(spark, scratch):
    item = words("item", 15)
    texts = [words("a", 60), words("a", 60), "short", f"{words('b', 40)} {item}", words("é", 50)]
    (spark.createDataFrame([(i, t, "en", "host", len(t)) for i, t in enumerate(texts)],
                           "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet"))
    spark.createDataFrame([("b", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, scratch).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == [0, 4] and all(r.exact and r.n_tokens == len(r.token_ids) > 50 for r in rows)
