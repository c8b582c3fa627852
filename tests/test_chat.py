"""Conversation-log jobs against plain-Python versions run thread by thread."""

from __future__ import annotations

import json
import re

import pandas as pd
import pytest

from tessera.plans import chat as C

from conftest import rows_of, sf_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    root = sf_dir(request.param)
    msgs = pd.read_parquet(f"{root}/chat_messages.parquet").drop_duplicates(["thread_id", "turn"])
    msgs = msgs.sort_values(["thread_id", "turn"])
    return spark, root, msgs


def assistant(msgs):
    return msgs[msgs.role.isin(["assistant", "model"])]


def test_compact_transcripts(case):
    spark, root, msgs = case
    want = []
    for tid, g in msgs.groupby("thread_id"):
        rows = list(g.itertuples())
        for i, r in enumerate(rows):
            nxt = rows[i + 1].role if i + 1 < len(rows) else None
            if r.role == "user" or nxt == "user" or i == len(rows) - 1:
                want.append((tid, r.turn, "user" if r.role == "user" else "assistant", r.content))
    assert rows_of(C.compact_transcripts(spark, root)) == sorted(want, key=repr)


def test_last_interactions(case):
    spark, root, msgs = case
    want = []
    for tid, g in msgs.groupby("thread_id"):
        rows = list(g.itertuples())
        users = [i for i, r in enumerate(rows) if r.role == "user"]
        taken = rows[users[-1]:] if users else rows[-1:]
        want.append((tid, len(taken), taken[-1].content, "\n".join(r.content for r in taken)))
    assert rows_of(C.last_interactions(spark, root)) == sorted(want, key=repr)


def test_search_control_tags(case):
    spark, root, msgs = case
    tag = re.compile(r'\[BUSCAR_INFO:\s*"(.*?)"\]')
    want = []
    for tid, g in assistant(msgs).groupby("thread_id"):
        prev = None
        for r in g.itertuples():
            m = tag.search(r.content)
            q = m.group(1).strip() if m else None
            rep = bool(q is not None and prev is not None and q.lower() == prev.lower())
            cleaned = tag.sub("", r.content).replace("[ITINERARIO_COMPLETO]", "").strip()
            want.append((tid, r.turn, q, rep, "[ITINERARIO_COMPLETO]" in r.content, cleaned))
            if q is not None:
                prev = q
    assert rows_of(C.search_control_tags(spark, root)) == sorted(want, key=repr)


def test_session_history(case):
    spark, root, msgs = case
    want = []
    for tid, g in msgs.groupby("thread_id"):
        hist = [("human" if r.role == "user" else "ai", r.content) for r in g.itertuples()
                if r.role in ("user", "assistant", "model")]
        if hist:
            want.append((tid, tuple((("type", t), ("content", c)) for t, c in hist)))
    assert rows_of(C.session_history(spark, root)) == sorted(want, key=repr)


def test_research_context(spark, scratch):
    found = '{"interest": "arte", "final_analysis": "Museos.", "sources": [{"url": "u1"}, {"url": ""}, {"url": "u2"}]}'
    results = [("a", 1, "tool", '{"interest": "arte", "error": "lento"}'), ("a", 2, "tool", '{"final_analysis": "", "error": ""}'),
               ("a", 3, "tool", '{"interest": "vino", "error": "sin red"}'), ("a", 4, "tool", found), ("a", 4, "tool", found),
               ("a", 5, "user", '{"interest": "mar"}'), ("a", 6, "tool", '{"interest": "mar"}]'), ("a", 7, "tool", "[1]"),
               ("b", 0, "tool", '{"interest": "sol", "final_analysis": "%s"}' % ("x" * 30000)), ("c", 0, "tool", "nada")]
    (spark.createDataFrame(results, "thread_id string, turn int, role string, content string")
     .write.parquet(f"{scratch}/chat_messages.parquet"))
    got = {r.thread_id: r for r in C.research_context(spark, scratch).collect()}
    assert sorted(got) == ["a", "b"]
    assert (got["a"].results, got["a"].successes) == (3, 1)
    assert got["a"].context == ("INVESTIGACIÓN PARA ITINERARIO:"
                                "\n\n## Investigación sobre ARTE:\nMuseos.\nFuentes principales para arte: u1, u2"
                                "\n\n## Investigación sobre DESCONOCIDO: No se encontró análisis de Firecrawl."
                                "\n\n## Investigación sobre VINO: sin red")
    assert len(got["b"].context) == 28000 + len("\n... (contexto truncado)")
    assert got["b"].context.endswith("xx\n... (contexto truncado)")


def answers(spark, folder, job, *texts):
    """Rows that ``job`` makes of assistant messages with these made-up texts, by message."""
    spark.createDataFrame([("t", i, "assistant", x) for i, x in enumerate(texts)],
                          "thread_id string, turn int, role string, content string").write.parquet(f"{folder}/chat_messages.parquet")
    return sorted(tuple(r)[1:] for r in job(spark, folder).collect())


def test_trip_summary_fields(spark, scratch):
    assert answers(spark, scratch, C.trip_summary_fields,
                   "Listo.\nDestino Elegido:  Roma \nIntereses Clave en Destino: arte,\ncomida\n",
                   "Destino Elegido:\nIntereses Clave en Destino: arte",
                   "destino elegido: Roma", "Hola") == [
        (0, "Roma", "arte,\ncomida", True), (1, "", "arte", False), (2, "Roma", None, False), (3, None, None, False)]


def test_topic_sections(spark, scratch):
    assert answers(spark, scratch, C.topic_sections,
                   "## [Arte]\nmuseos\n\n## [Comida]\nmercados\n\n## [Arte]\ngalerías\n\n## [Vacío]\n", "nada") == [
        (0, 1, "Arte", "galerías"), (0, 2, "Comida", "mercados")]


def test_place_names(spark, scratch):
    assert answers(spark, scratch, C.place_names, '["Torre Alta", " Torre Alta ", 3, ""]',
                   "10 sitios: visita Torre Alta, luego nada", "[]") == [(0, ["Torre Alta"]), (1, ["Torre Alta"])]
