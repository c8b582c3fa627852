"""Quality rules for documents and for the hosts they come from.

Every document is measured and tested on its own.  Failures are then summed per
host, and each host's failure rate is pulled towards the rate of all hosts by a
beta prior fitted to them, so that a host with few documents is not condemned by
one or two of them.  A host whose shrunken rate is too high loses all its
documents.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import carried
from tessera.session import session_checkpoint_dir
from tessera.sources.tables import maybe_broadcast

WHITE_SPACE = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _count(column: Column) -> Column:
    return column.cast("long")


def measure(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Words are runs without ASCII white space.  ``n_dup_lines`` counts lines with
    a word that equal an earlier line.  ``n_repeat_words`` counts the words inside
    windows of eight words that occur twice or more in the text; windows are
    compared by 64-bit hash.  A null or empty text has zeros.
    """
    keep = [F.col(f"`{c}`") for c in carried(docs, MEASURES, carry)]
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    trimmed = F.btrim(body, F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")

    stage = docs.select(*keep, words.alias("__words"), lines.alias("__lines"))
    joined = F.array_join("__words", "")
    runs = F.transform(F.sequence(F.lit(1), F.size("__words") - (WINDOW - 1)),
                       lambda i: F.xxhash64(F.slice("__words", i, WINDOW)))
    stage = stage.select(*keep, _count(F.size("__words")).alias("n_words"), joined.alias("__joined"),
                         _count(F.size("__lines") - F.size(F.array_distinct("__lines"))).alias("n_dup_lines"),
                         F.when(F.size("__words") > WINDOW, runs).alias("__runs"))
    # Texts in which all windows differ, most of them, go no further than this test.
    repeats = F.size(F.array_distinct("__runs")) < F.size("__runs")
    placed = F.sort_array(F.transform("__runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    stage = stage.select(*keep, "n_words", "n_dup_lines", _count(F.char_length("__joined")).alias("word_chars"),
                         _count(F.char_length("__joined") - F.char_length(F.translate("__joined", SYMBOLS, ""))).alias("n_symbols"),
                         F.when(repeats, placed).alias("__placed"))

    def run(i: Column) -> Column:
        return F.get("__placed", i)["run"]

    twice = F.transform("__placed", lambda p, i: F.when(p["run"].eqNullSafe(run(i - 1))
                                                        | p["run"].eqNullSafe(run(i + 1)), p["at"]))
    stage = stage.select(*keep, *MEASURES[:4], F.sort_array(F.array_compact(twice)).alias("__at"))
    covered = F.aggregate(F.zip_with("__at", F.slice("__at", 2, F.greatest(F.size("__at"), F.lit(1))),
                                     lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
                          F.lit(0), lambda total, n: total + n)
    return stage.select(*keep, *MEASURES[:4], _count(F.coalesce(covered, F.lit(0))).alias("n_repeat_words"))


def fails_alone(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Column: the document is too short or repeats itself too much."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def host_rates(judged: DataFrame, host: str = "source", failed: str = "base_failed") -> DataFrame:
    """Per non-null host: ``n_docs``, ``n_failed`` and ``failure_rate``, shrunken by a beta prior.

    The prior's mean is the overall rate.  Its weight comes from how much more
    the hosts' rates differ than chance alone would make them (method of moments);
    if they do not, the prior outweighs every host.
    """
    session_checkpoint_dir(judged.sparkSession)
    hosts = (judged.where(F.col(f"`{host}`").isNotNull()).groupBy(F.col(f"`{host}`").alias("__host"))
             .agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col(failed).cast("long")).alias("n_failed")).checkpoint())
    n, f = F.col("n_docs"), F.col("n_failed")
    total = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.sum("n_docs").alias("n"), F.sum("n_failed").alias("f"),
                      F.sum(f * f / n).alias("squares"), F.sum(n * n).alias("nn")).first()
    if not total.hosts:
        return hosts.withColumn("failure_rate", F.lit(0.0))
    mean = total.f / total.n
    chance = mean * (1 - mean)
    spread = total.squares - total.n * mean * mean - (total.hosts - 1) * chance
    between = spread / (total.n - total.nn / total.n) if total.hosts > 1 and total.n > total.hosts else 0.0
    weight = min(max(chance / between - 1, 1.0), 1e9) if between > 0 else 1e9
    return hosts.withColumn("failure_rate", (f + weight * mean) / (n + weight))


def judge(docs: DataFrame, text: str = "text", host: str = "source", max_host_rate: float = 0.5,
          carry: list[str] | None = None) -> DataFrame:
    """Add the measures, ``base_failed``, ``host_rate`` and ``kept``.

    A document is kept if it passes on its own and its host's shrunken failure
    rate is at most ``max_host_rate``.  Documents without a host are judged alone.
    """
    session_checkpoint_dir(docs.sparkSession)
    results = [*MEASURES, "base_failed", "host_rate", "kept"]
    keep = carried(docs, results, carry)
    every = measure(docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("__body"),
                                F.col(f"`{host}`").alias("__host")), "__body", [*keep, "__host"])
    # Both the hosts' rates and the verdicts need the measures, which are costly.
    every = every.withColumn("base_failed", fails_alone()).checkpoint()
    rates = host_rates(every, "__host").select("__host", F.col("failure_rate").alias("host_rate"))
    every = every.join(maybe_broadcast(rates), "__host", "left")
    good = ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)
    return every.select(*[F.col(f"`{c}`") for c in keep], *MEASURES, "base_failed", "host_rate", good.alias("kept"))
