"""Travel-assistant conversation logs: transcripts, history, tags and fields.

Messages are deduplicated on (thread_id, turn) after one hash repartition on
``thread_id``; every later window and aggregate is keyed by the thread, so
Spark reuses that partitioning instead of shuffling again.  Text extraction
uses JVM regular expressions and the Variant JSON functions, never Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import json_value
from tessera.sources.html import sql_literal
from tessera.sources.tables import read_table

ASSISTANT_ROLES = ("assistant", "model")
SEARCH_TAG = r'\[BUSCAR_INFO:\s*"(.*?)"\]'
COMPLETE_TAG = "[ITINERARIO_COMPLETO]"
DEST_LABEL = "Destino Elegido:"
INTEREST_LABEL = "Intereses Clave en Destino:"
# A destination ends at the line that names the interests; interests run to the end.
DEST_RE = rf"(?is){DEST_LABEL} *(.*?)(?:\n{INTEREST_LABEL}.*)?\z"
INTEREST_RE = rf"(?is){INTEREST_LABEL}(.*)\z"
# Destination texts that are placeholders, not a chosen place.
PLACEHOLDER_DESTINATIONS = ("", "aún por decidir", "un lugar cálido", "[destino específico elegido]",
                            "destino específico elegido", "no especificados", "[ciudad específica elegida]")
SECTION_RE = r"(?is)##\s*\[([^\]]+)\]\s*\n(.*?)(?=\n\n##|\n*\z)"
PLACE_RE = r"(?U)\b[A-Z][A-Za-zÀ-ÖØ-öø-ÿ'\s.-]{5,}[A-Za-zÀ-ÖØ-öø-ÿ']\b"
# Words that mark a capitalised phrase as generic rather than a place name.
GENERIC_PLACE_WORDS = ("día", "mañana", "tarde", "noche", "consejo", "almuerzo", "comida", "cena", "restaurante",
                       "museo", "parque", "jardín", "catedral", "iglesia", "barrio", "calle", "plaza", "avenida",
                       "distrito", "ciudad")
MAX_PLACES = 7
CONTEXT_HEADER = "INVESTIGACIÓN PARA ITINERARIO:"
MAX_CONTEXT = 28000
TRUNCATED = "\n... (contexto truncado)"


def strip_py(c: Column) -> Column:
    """Trim white space at both ends, as Python's str.strip() does."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per (thread_id, turn), partitioned by thread."""
    return one_per_turn(read_table(spark, root, "chat_messages"))


def one_per_turn(msgs: DataFrame) -> DataFrame:
    return msgs.repartition("thread_id").dropDuplicates(["thread_id", "turn"])


def assistant_messages(msgs: DataFrame) -> DataFrame:
    return msgs.where(F.col("role").isin(*ASSISTANT_ROLES))


# ------------------------------------------------------------ transcripts ---

def compact_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Each user message, the message before it, and the thread's last one."""
    msgs = messages(spark, root)
    w = Window.partitionBy("thread_id").orderBy("turn")
    nxt = F.lead("role").over(w)
    kept = (msgs.withColumn("_next", nxt).withColumn("_last", F.lead("turn").over(w).isNull())
            .where((F.col("role") == "user") | (F.col("_next") == "user") | F.col("_last")))
    return kept.select("thread_id", "turn",
                       F.when(F.col("role") == "user", "user").otherwise("assistant").alias("role"), "content")


def last_interactions(spark: SparkSession, root: str) -> DataFrame:
    """From each thread's last user message to its end, as one text."""
    msgs = messages(spark, root)
    thread = Window.partitionBy("thread_id")
    start = F.coalesce(F.max(F.when(F.col("role") == "user", F.col("turn"))).over(thread),
                       F.max("turn").over(thread))
    tail = msgs.withColumn("_start", start).where(F.col("turn") >= F.col("_start"))
    g = tail.groupBy("thread_id").agg(F.sort_array(F.collect_list(F.struct("turn", "content"))).alias("_m"))
    return g.select("thread_id", F.size("_m").cast("int").alias("messages"),
                    F.element_at("_m", -1)["content"].alias("response"),
                    F.array_join(F.transform("_m", lambda m: m["content"]), "\n").alias("text"))


def session_history(spark: SparkSession, root: str) -> DataFrame:
    """Per thread, the human and model messages in order."""
    msgs = messages(spark, root)
    typed = msgs.select("thread_id", "turn", "content",
                        F.when(F.col("role") == "user", "human")
                        .when(F.col("role").isin(*ASSISTANT_ROLES), "ai").alias("type")).where(F.col("type").isNotNull())
    g = typed.groupBy("thread_id").agg(F.sort_array(F.collect_list(F.struct("turn", "type", "content"))).alias("_h"))
    return g.select("thread_id", F.transform("_h", lambda h: F.struct(h["type"].alias("type"),
                                                                      h["content"].alias("content"))).alias("history"))


def user_threads_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Each user's threads numbered by thread id, newest id first."""
    pairs = read_table(spark, root, "chat_messages").select("user_id", "thread_id").distinct()
    w = Window.partitionBy("user_id").orderBy(F.col("thread_id").desc())
    return pairs.withColumn("position", F.row_number().over(w).cast("int"))


# ------------------------------------------------------------------ tags ---

def trip_summary_fields(spark: SparkSession, root: str) -> DataFrame:
    """Destination and interests of assistant summaries, and finality."""
    return summary_fields(messages(spark, root))


def summary_fields(msgs: DataFrame, *carry: str) -> DataFrame:
    msgs = assistant_messages(msgs)
    content = F.col("content")
    dest = F.when(content.rlike(r"(?i)Destino Elegido:"), strip_py(F.regexp_extract(content, DEST_RE, 1)))
    interests = F.when(content.rlike(r"(?i)Intereses Clave en Destino:"),
                       strip_py(F.regexp_extract(content, INTEREST_RE, 1)))
    final = (content.contains(DEST_LABEL) & content.contains(INTEREST_LABEL) & ~content.rlike(SEARCH_TAG)
             & F.coalesce(~F.lower(dest).isin(*PLACEHOLDER_DESTINATIONS), F.lit(False)))
    return msgs.select("thread_id", "turn", *carry, dest.alias("destination"), interests.alias("interests"),
                       final.alias("is_final"))


def travel_preferences(spark: SparkSession, root: str) -> DataFrame:
    """What travellers want to do where, from the last final summary of each conversation."""
    return preferences_from(messages(spark, root))


def preferences_from(msgs: DataFrame) -> DataFrame:
    """Per destination and interest: threads, users, and the share of the destination's threads."""
    final = (summary_fields(msgs, "user_id").where("is_final").groupBy("thread_id")
             .agg(F.max_by(F.struct("destination", "interests", "user_id"), "turn").alias("last")))
    parts = F.transform(F.split(F.lower("last.interests"), ","), strip_py)
    final = final.select(F.lower("last.destination").alias("destination"), "last.user_id",
                         F.array_distinct(F.filter(parts, lambda part: part != "")).alias("wishes"))
    threads = final.groupBy("destination").agg(F.count(F.lit(1)).alias("all_threads"))
    wanted = (final.select("destination", "user_id", F.explode("wishes").alias("interest"))
              .groupBy("destination", "interest")
              .agg(F.count(F.lit(1)).alias("threads"), F.count_distinct("user_id").alias("users")))
    return wanted.join(threads, "destination").select(
        "destination", "interest", "threads", "users", (F.col("threads") / F.col("all_threads")).alias("share"))


def search_control_tags(spark: SparkSession, root: str) -> DataFrame:
    """Search request, repeat flag, completion flag and cleaned text."""
    msgs = assistant_messages(messages(spark, root))
    content = F.col("content")
    query = F.when(content.rlike(SEARCH_TAG), strip_py(F.regexp_extract(content, SEARCH_TAG, 1)))
    tagged = msgs.withColumn("search_query", query)
    w = Window.partitionBy("thread_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last("search_query", ignorenulls=True).over(w)
    cleaned = strip_py(F.replace(F.regexp_replace(content, SEARCH_TAG, ""), F.lit(COMPLETE_TAG), F.lit("")))
    return tagged.select(
        "thread_id", "turn", "search_query",
        F.coalesce(F.lower(F.col("search_query")) == F.lower(previous), F.lit(False)).alias("is_repeat"),
        content.contains(COMPLETE_TAG).alias("is_complete"), cleaned.alias("cleaned"))


def topic_sections(spark: SparkSession, root: str) -> DataFrame:
    """'## [topic]' blocks of assistant messages as (topic, query) rows.

    Blocks with an empty query are dropped; a repeated topic keeps the
    position of its first block and the query of its last one.
    """
    msgs = assistant_messages(messages(spark, root))
    pat = sql_literal(SECTION_RE)
    trim = "regexp_replace({v}, '(?U)^\\\\s+|\\\\s+$', '')"
    secs = msgs.select("thread_id", "turn", F.expr(
        f"filter(zip_with(regexp_extract_all(content, {pat}, 1), regexp_extract_all(content, {pat}, 2), "
        f"(t, q) -> named_struct('topic', {trim.format(v='t')}, 'query', {trim.format(v='q')})), "
        f"s -> s.query <> '')").alias("_s"))
    ordered = secs.select("thread_id", "turn", "_s", F.array_distinct(F.transform("_s", lambda s: s["topic"])).alias("_t"))
    rows = ordered.select("thread_id", "turn", F.expr(
        "transform(_t, (t, i) -> named_struct('section_no', i + 1, 'topic', t,"
        " 'query', element_at(filter(_s, s -> s.topic = t), -1).query))").alias("_r"))
    return rows.select("thread_id", "turn", F.inline("_r")).select(
        "thread_id", "turn", F.col("section_no").cast("int"), "topic", "query")


def place_names(spark: SparkSession, root: str) -> DataFrame:
    """Up to seven distinct place names per assistant message."""
    msgs = assistant_messages(messages(spark, root))
    generic = " OR ".join(f"instr(lower(p), {sql_literal(w)}) > 0" for w in GENERIC_PLACE_WORDS)
    from_json = ("filter(transform(try_variant_get(_v, '$', 'array<variant>'), e -> CASE WHEN "
                 "schema_of_variant(e) = 'STRING' THEN regexp_replace(try_variant_get(e, '$', 'string'), "
                 "'(?U)^\\\\s+|\\\\s+$', '') END), p -> p IS NOT NULL AND p <> '')")
    from_text = (f"filter(transform(regexp_extract_all(content, {sql_literal(PLACE_RE)}, 0), "
                 f"p -> regexp_replace(p, '^[ .,;]+|[ .,;]+$', '')), "
                 f"p -> p rlike '(?U)\\\\S\\\\s+\\\\S' AND NOT ({generic}))")
    places = F.expr(f"slice(array_distinct(CASE WHEN _v IS NOT NULL THEN coalesce({from_json}, array()) "
                    f"ELSE {from_text} END), 1, {MAX_PLACES})")
    out = (msgs.withColumn("_v", json_value("content"))
           .select("thread_id", "turn", places.alias("places")))
    return out.where(F.size("places") > 0)


def research_context(spark: SparkSession, root: str) -> DataFrame:
    """Per thread, research results labelled and joined into one context."""
    msgs = messages(spark, root).where(F.col("role") == "tool")
    parsed = (msgs.withColumn("_v", json_value("content"))
              .where(F.expr("_v IS NOT NULL AND startswith(schema_of_variant(_v), 'OBJECT')")))
    fields = parsed.select(
        "thread_id", "turn",
        F.expr("coalesce(try_variant_get(_v, '$.interest', 'string'), 'desconocido')").alias("interest"),
        F.expr("try_variant_get(_v, '$.final_analysis', 'string')").alias("analysis"),
        F.expr("CASE WHEN variant_get(_v, '$.error') IS NULL OR is_variant_null(variant_get(_v, '$.error')) "
               "THEN NULL ELSE coalesce(try_variant_get(_v, '$.error', 'string'), to_json(variant_get(_v, '$.error'))) END"
               ).alias("error"),
        F.expr("filter(transform(try_variant_get(_v, '$.sources', 'array<variant>'), "
               "s -> try_variant_get(s, '$.url', 'string')), u -> u IS NOT NULL AND u <> '')").alias("urls"))
    status = (F.when(F.col("analysis").isNotNull() & (F.col("analysis") != ""), "success")
              .when(F.col("error") != "", "failed_research").otherwise("no_data"))
    labelled = fields.withColumn("status", status)
    # Per (thread, interest): the first position and the latest result.
    per_interest = labelled.groupBy("thread_id", "interest").agg(
        F.min("turn").alias("pos"),
        F.max_by(F.struct("status", "analysis", "error", "urls"), F.col("turn")).alias("r"))
    part = F.concat(
        F.lit("\n\n## Investigación sobre "), F.upper("interest"), F.lit(":"),
        F.when(F.col("r.status") == "success",
               F.concat(F.lit("\n"), F.col("r.analysis"),
                        F.when(F.size(F.coalesce(F.col("r.urls"), F.array())) > 0,
                               F.concat(F.lit("\nFuentes principales para "), F.col("interest"), F.lit(": "),
                                        F.array_join(F.col("r.urls"), ", "))).otherwise(F.lit(""))))
        .when(F.col("r.status") == "failed_research", F.concat(F.lit(" "), F.col("r.error")))
        .otherwise(F.lit(" No se encontró análisis de Firecrawl.")))
    pieces = per_interest.select("thread_id", "pos", part.alias("part"),
                                 (F.col("r.status") == "success").cast("int").alias("ok"))
    g = pieces.groupBy("thread_id").agg(
        F.count(F.lit(1)).cast("int").alias("results"), F.sum("ok").cast("int").alias("successes"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "part"))), lambda s: s["part"]), "")
        .alias("_body"))
    full = F.concat(F.lit(CONTEXT_HEADER), F.col("_body"))
    context = F.when(F.length(full) > MAX_CONTEXT, F.concat(F.substring(full, 1, MAX_CONTEXT), F.lit(TRUNCATED))
                     ).otherwise(full)
    return g.select("thread_id", "results", "successes", context.alias("context"))
