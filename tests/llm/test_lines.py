"""Removal of lines that many documents share, against a plain Python version on small rows made here."""

import re
from collections import defaultdict

import pytest

from gridwarp.llm import line_dedup

MENU = "  HOME | News | Über uns \t"


@pytest.fixture(scope="module")
def texts():
    out = {k: f"{MENU}\nOwn line {k}\n\nsubscribe now\r\n{'Imprint' if k < 9 else 'x'}" for k in range(12)}
    out |= {20: None, 21: "", 22: "\n", 23: " home | news | Über uns", 24: "HOME | NEWS | über uns", 25: "\n".join(["Subscribe now"] * 3000 + ["end"]), 26: "subscribe now"}
    return out


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text.strip(" \t\n\x0b\f\r"))


def expected(texts, least):
    holders = defaultdict(set)
    for k, text in texts.items():
        for line in (text or "").split("\n"):
            holders[lower(line)].add(k)
    for k, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not lower(x) or len(holders[lower(x)]) < least]
        yield k, ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_common_lines_go_everywhere(spark, texts):
    docs = spark.createDataFrame([(k, t, "own", 3) for k, t in texts.items()], "doc_id long, text string, document string, n_lines int").repartition(3)
    got = {r.row.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.cut_lines(docs).collect()}
    assert got == dict(expected(texts, line_dedup.MIN_DOCUMENTS))
    assert got[25] == ("end", 3001, 3000) and got[26] == ("", 1, 1) and got[24][2] == 0
    kept = line_dedup.drop_common_lines(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text, r.document, r.n_lines) for r in kept.collect()} == {(k, v[0], "own", 3) for k, v in got.items()}
    assert line_dedup.cut_lines(docs.limit(0)).count() == 0


def test_repeated_rows_are_one_document(spark):
    rows = [(1, "a\nb")] * 12 + [(None, "a")] * 12 + [(1, "a\nc"), (2, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.n_dropped for r in line_dedup.cut_lines(docs, min_documents=5).collect()] == [0] * 26
    got = line_dedup.cut_lines(docs, min_documents=4).collect()
    assert sorted({(r.row.doc_id or 0, r.text) for r in got}) == [(0, ""), (1, "b"), (1, "c"), (2, "")] and len(got) == 26
