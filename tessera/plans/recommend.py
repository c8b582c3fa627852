"""Course recommendation for every employee profile.

All searches are exact cosine searches (:func:`tessera.operators.vectors.exact_top_k`).
Filters keep their place relative to the top-n cut, because moving them
changes the answer: the level filter runs before the search (as a search
group), the language filter after the top 200 (or top ``5k``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.inference import HashingEmbedder, embed
from tessera.operators.vectors import exact_top_k, mmr_rerank, shares_value, top_k_lists
from tessera.session import materialise
from tessera.sources.tables import maybe_broadcast, read_table

POOL = 200
K = 10


def courses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "courses")


def employees(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees")


def level_items(courses_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """One row per course and experience level it admits (strict test), with further ``columns``."""
    ok = F.col("level_min").isNotNull() & F.col("level_max").isNotNull() & (F.col("level_min") <= F.col("level_max"))
    return courses_df.where(ok).select(
        *dict.fromkeys(["course_id", "embedding", *columns]),
        F.explode(F.sequence(F.col("level_min").cast("bigint"), F.col("level_max").cast("bigint"))).alias("level"))


def cosine_top_k(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    """The k most similar courses per employee, no filters."""
    top = exact_top_k(employees(spark, root), courses(spark, root), k, ["employee_id"], "embedding", "course_id", "embedding",
                      item_cols=["title"])
    return top.select("employee_id", F.col("rank").cast("int"), "course_id", "title", "similarity")


def suitable_lists(people: DataFrame, courses_df: DataFrame, pool: int = POOL, keep: int | None = None,
                   columns: Sequence[str] = (), person_columns: Sequence[str] = ()) -> DataFrame:
    """Per employee: the top ``pool`` level-suitable courses, then only those
    passing the language filter, the first ``keep`` of them as a list ``found`` in ranking order.

    ``columns`` of the courses and ``person_columns`` come along.
    """
    queries = people.where(F.col("experience_level").isNotNull()).select(
        "employee_id", "employee_langs", *person_columns, "embedding", F.col("experience_level").cast("bigint").alias("level"))
    return top_k_lists(queries, level_items(courses_df, ["course_langs", *columns]), pool, ["employee_id", "employee_langs", *person_columns],
                       "embedding", "course_id", "embedding", group_cols=["level"], item_cols=["course_langs", *columns],
                       shared=("employee_langs", "course_langs"), keep=keep)


def suitable_courses(people: DataFrame, courses_df: DataFrame, pool: int = POOL, keep: int | None = None,
                     columns: Sequence[str] = (), person_columns: Sequence[str] = ()) -> DataFrame:
    """The courses of :func:`suitable_lists` as rows, numbered in ranking order."""
    top = suitable_lists(people, courses_df, pool, keep, columns, person_columns)
    return top.select("employee_id", *person_columns, F.posexplode("found").alias("_n", "_c")).select(
        "employee_id", "_c.course_id", (F.col("_n") + 1).alias("pool_rank"), "_c.similarity", *[f"_c.{c}" for c in columns], *person_columns)


def recommend(people: DataFrame, courses_df: DataFrame, k: int = K, pool: int = POOL) -> DataFrame:
    """The first ``k`` suitable courses of every person."""
    return suitable_courses(people, courses_df, pool, k, ["title"]).select(
        "employee_id", F.col("pool_rank").alias("rank"), "course_id", "title", F.round("similarity", 4).alias("similarity"))


def profile_recommendations(spark: SparkSession, root: str, k: int = K, pool: int = POOL) -> DataFrame:
    """Ten nearest level-suitable courses per employee after the language
    filter on the top 200."""
    return recommend(employees(spark, root), courses(spark, root), k, pool)


def profile_recommendations_mmr(spark: SparkSession, root: str, lam: float = 0.5, k: int = K,
                                pool: int = POOL) -> DataFrame:
    """Diversity re-ranked recommendations (maximal marginal relevance)."""
    people, c = employees(spark, root), courses(spark, root)
    if people.groupBy("employee_id").count().where("count > 1").isEmpty():
        cand, order = suitable_lists(people, c, pool, columns=["embedding"]), None
    else:
        # Rows with the same id share one pool, so their candidates have to be brought together.
        cand, order = suitable_courses(people, c, pool, columns=["embedding"]), "pool_rank"
    picked = mmr_rerank(cand, "employee_id", "course_id", "embedding", order, "similarity", lam, k)
    return (picked.join(c.select("course_id", "title"), "course_id")
            .select("employee_id", F.col("rank").cast("int"), "course_id", "title",
                    F.round("similarity", 4).alias("similarity")))


def study_plans(candidates: DataFrame) -> DataFrame:
    """Fill each employee's hours with courses, best first.

    ``candidates`` has ``employee_id``, ``available_hours``, ``pool_rank`` and the
    course's ``course_id``, ``title`` and ``hours``.  A course that no longer fits is
    passed over and the next one tried.  Lists are at most as long as the search pool.
    """
    course = F.struct("pool_rank", "course_id", "title", "hours")
    lists = candidates.groupBy("employee_id").agg(
        F.greatest(F.coalesce(F.max("available_hours"), F.lit(0)), F.lit(0)).cast("double").alias("budget"),
        F.array_sort(F.collect_list(course)).alias("courses"))
    none = F.array().cast("array<struct<course_id:string,title:string,hours:double,hours_left:double>>")

    def choose(plan: Column, c: Column) -> Column:
        left = plan["left"] - c["hours"]
        taken = F.struct(c["course_id"].alias("course_id"), c["title"].alias("title"), c["hours"].alias("hours"), left.alias("hours_left"))
        fits = (c["hours"] >= 0) & (c["hours"] <= plan["left"])
        return F.when(fits, F.struct(left.alias("left"), F.array_append(plan["taken"], taken).alias("taken"))).otherwise(plan)

    plan = F.aggregate("courses", F.struct(F.col("budget").alias("left"), none.alias("taken")), choose, lambda p: p["taken"])
    return lists.select("employee_id", F.posexplode(plan).alias("n", "c")).select(
        "employee_id", (F.col("n") + 1).alias("position"), "c.*")


def training_plans(spark: SparkSession, root: str, pool: int = POOL) -> DataFrame:
    """For every employee, the best-fitting suitable courses that fit into the hours available."""
    c = courses(spark, root).withColumn("hours", F.col("hours").cast("double"))
    return study_plans(suitable_courses(employees(spark, root), c, pool, columns=["title", "hours"], person_columns=["available_hours"]))


def gap_queries(employees_df: DataFrame, roles: DataFrame, columns: Sequence[str] = (), max_roles: int = 10_000) -> DataFrame:
    """One query per (employee, role): role vector minus employee vector, with further ``columns`` of the employee.

    The output is defined over every pair, so the roles are joined to the
    employees on vector length; the role table is broadcast only when its
    row count is proven under ``max_roles``, otherwise the join shuffles.
    """
    e = employees_df.where(F.col("embedding").isNotNull()).select(
        "employee_id", *columns, F.col("embedding").cast("array<double>").alias("_e"), F.size("embedding").alias("_dim"))
    r = roles.where(F.col("embedding").isNotNull()).select(
        "role_name", F.col("embedding").cast("array<double>").alias("_r"), F.size("embedding").alias("_dim"))
    r = maybe_broadcast(r, max_roles)
    pairs = e.join(r, "_dim")
    return pairs.select("employee_id", "role_name", *columns,
                        F.zip_with("_r", "_e", lambda a, b: a - b).alias("gap"))


def gap_lists(employees_df: DataFrame, roles: DataFrame, courses_df: DataFrame, k: int, columns: Sequence[str] = (),
              item_cols: Sequence[str] = (), max_roles: int = 10_000) -> DataFrame:
    """The ``k`` courses nearest to the gap of every (employee, role), as a list ``found``, with ``columns`` of the employee.

    Up to ``max_roles`` roles are handed to the search, which forms the gaps where it compares them, so only the
    employees are shuffled.  More roles are joined to the employees beforehand.
    """
    few = roles.where(F.col("embedding").isNotNull()).select("role_name", F.col("embedding").cast("array<double>")).limit(max_roles + 1).collect()
    if len(few) > max_roles:
        return top_k_lists(gap_queries(employees_df, roles, columns), courses_df, k, ["employee_id", "role_name", *columns], "gap",
                           "course_id", "embedding", item_cols=item_cols)
    return top_k_lists(employees_df, courses_df, k, ["employee_id", *columns], "embedding", "course_id", "embedding",
                       item_cols=item_cols, towards=[tuple(r) for r in few]).withColumnRenamed("towards", "role_name")


def skill_gap_courses(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    """Courses nearest to (role vector - employee vector), every pair."""
    q = gap_queries(employees(spark, root), read_table(spark, root, "roles"))
    top = exact_top_k(q, courses(spark, root), k, ["employee_id", "role_name"], "gap", "course_id", "embedding")
    return top.select("employee_id", "role_name", F.col("rank").cast("int"), "course_id", "similarity")


def skill_gap_courses_filtered(spark: SparkSession, root: str, k: int = K, over_fetch: int = 5) -> DataFrame:
    """Skill-gap search over-fetching ``over_fetch * k``, then language and
    lenient level filters, best ``k`` survivors."""
    e = employees(spark, root)
    person = ["employee_langs", "experience_level"]
    top = gap_lists(e, read_table(spark, root, "roles"), courses(spark, root), over_fetch * k, person,
                    ["course_langs", "level_min", "level_max"])
    lvl = F.col("experience_level")

    def suits(c: Column) -> Column:
        lenient = lvl.isNull() | ((c["level_min"].isNull() | (c["level_min"] - 1 <= lvl))
                                  & (c["level_max"].isNull() | (lvl <= c["level_max"] + 1)))
        return shares_value(c["course_langs"], F.col("employee_langs")) & lenient

    return top.select("employee_id", "role_name", F.posexplode(F.slice(F.filter("found", suits), 1, k)).alias("_n", "_c")).select(
        "employee_id", "role_name", (F.col("_n") + 1).alias("rank"), "_c.course_id", "_c.similarity")


def employee_languages(employees_df: DataFrame) -> DataFrame:
    """Clean language list (split on commas, trimmed, blanks dropped) and
    available hours defaulting to 0."""
    parts = F.split(F.coalesce(F.col("languages"), F.lit("")), ",")
    langs = F.filter(F.transform(parts, lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", "")), lambda p: p != "")
    return employees_df.select("employee_id", langs.alias("langs"),
                               F.coalesce(F.col("available_hours"), F.lit(0)).cast("bigint").alias("available_hours"))


def employee_languages_normalize(spark: SparkSession, root: str) -> DataFrame:
    return employee_languages(employees(spark, root))


def search_courses(queries: DataFrame, courses_df: DataFrame, embedder: Callable[[], object] = HashingEmbedder, k: int = K,
                   levels: tuple[int, int] = (0, 10)) -> tuple[DataFrame, DataFrame]:
    """Free-text search with a strict level filter.

    ``queries`` has ``query_id``, ``text`` and ``level``.  Blank text or a
    level outside ``levels`` is rejected (second output, with a reason); the
    rest are matched against the descriptions of level-suitable courses.  One model
    embeds both, since vectors of different models cannot be compared.
    """
    blank = F.col("text").isNull() | (F.regexp_replace("text", r"(?U)\s+", "") == "")
    bad_level = F.col("level").isNull() | ~F.col("level").between(*levels)
    reason = F.when(blank, "blank_text").when(bad_level, "unknown_level")
    tagged = queries.withColumn("reason", reason)
    rejects = tagged.where(F.col("reason").isNotNull())
    q = materialise(embed(tagged.where(F.col("reason").isNull()), "text", embedder).select(
        "query_id", "embedding", F.col("level").cast("bigint").alias("level")))
    described = materialise(embed(courses_df.drop("embedding"), "description", embedder).select(
        "course_id", "title", "level_min", "level_max", "embedding"))
    top = exact_top_k(q, level_items(described, ["title"]), k, ["query_id"], "embedding", "course_id", "embedding",
                      group_cols=["level"], item_cols=["title"])
    out = top.select("query_id", F.col("rank").cast("int"), "course_id", "title", F.round("similarity", 4).alias("similarity"))
    return out, rejects


def semantic_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest level-suitable courses for every course search sent to the applications."""
    searches = read_table(spark, root, "app_requests").where("kind = 'search'").select(
        F.col("request_id").alias("query_id"), F.col("query_text").alias("text"), F.col("experience_level").alias("level"))
    return search_courses(searches, read_table(spark, root, "courses"))[0]
