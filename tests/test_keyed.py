"""Sign-ups and profile updates on rows made up for the tests."""

from __future__ import annotations

from tessera.operators.keyed import insert_unique
from tessera.plans.enrichment import enrich_profiles


def test_only_accepted_rows_block_later_ones(spark):
    schema = "at int, id string, mail string"
    stored = spark.createDataFrame([(0, "old", "old@x")], schema)
    batch = spark.createDataFrame([
        (1, "a", "a@x"), (2, "a", "b@x"), (3, "c", "b@x"), (4, "c", "d@x"), (5, "d", "d@x"),
        (6, "e", "old@x"), (7, "e", "e@x"), (8, "f", "f@x"), (8, "f", "f@x"), (9, "", "g@x"), (10, "h", None), (11, "i", None)], schema)
    accepted, rejects = insert_unique(stored, batch, ["id", "mail"], ["at"], required=["id"])
    assert sorted(r.at for r in accepted.collect()) == [1, 3, 5, 7, 8, 10, 11]
    assert sorted((r.at, r.reason) for r in rejects.collect()) == [
        (2, "duplicate_in_batch"), (4, "duplicate_in_batch"), (6, "taken"), (8, "duplicate_in_batch"), (9, "missing_field")]
    assert accepted.columns == batch.columns


def test_profiles_are_updated_whole_or_not_at_all(spark):
    class FailsOnOne:
        def embed(self, texts):
            if any("broken" in t for t in texts):
                raise ValueError("broken")
            return [[1.0] for _ in texts]

    employees = spark.createDataFrame([(1, "old", 3, [0.0], "then"), (2, "old", 3, [0.0], "then")],
                                      "employee_id long, description string, experience_level long, embedding array<float>, processed_at string")
    documents = spark.createDataFrame([(1, "Good text."), (2, "A broken text."), (9, "Nobody.")], "employee_id long, text string")
    updated, unmatched = enrich_profiles(documents, employees, embedder=FailsOnOne)
    first, second = updated.orderBy("employee_id").collect()
    assert first.description != "old" and first.embedding == [1.0] and first.processed_at != "then"
    assert tuple(second) == (2, "old", 3, [0.0], "then")
    assert [r.employee_id for r in unmatched.collect()] == [9]
