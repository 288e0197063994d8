"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import re

import pytest

from commentlab.llm import lexical_search
from tests.llm.conftest import BASE, LONG, TEXTS, frame, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = {1: BASE, 2: "one TWO, one", 3: None, 4: "...", 5: "é中 " + prose(5, 20), 6: "unheardofterm", 7: LONG[:3000]}


def terms(text: str | None) -> list[str]:
    return [t.encode().lower().decode() for t in TERM.findall(text or "")]


def expected(texts: dict, items: dict, top: int) -> list[tuple]:
    held = {k: terms(t) for k, t in texts.items()}
    n, length = sum(bool(t) for t in held.values()), sum(map(len, held.values()))
    out = []
    for item, text in items.items():
        scores = []
        for k, found in held.items():
            norm, score = 50 + (50 * len(found) * n) // max(length, 1), 0
            for t in set(terms(text)) & set(found):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in x for x in held.values()) + 1)))
                tf = found.count(t)
                score += weight * ((10**9 * tf) // (1000 * tf + 20 * norm))
            scores.append((-score, k))
        out += [(item, r, k, -s) for r, (s, k) in enumerate(sorted(scores)[:top], 1) if s < 0]
    return out


@pytest.mark.parametrize("top, item_terms", [(3, 50_000), (50, 40)])
def test_best_documents(spark, docs, monkeypatch, top, item_terms):
    monkeypatch.setattr(lexical_search, "ITEM_TERMS", item_terms)
    items = spark.createDataFrame(list(ITEMS.items()), "item_id long, text string")
    found = lexical_search.ranked(docs, items, top)
    assert sorted(map(tuple, found.collect())) == expected(TEXTS, ITEMS, top)


def test_deep_trees_lose_no_document(spark):
    texts = {k: prose(k % 150, 30 + k % 7) for k in range(600)}
    items = {k: prose(1000 + k, 25) for k in range(20)} | {99: texts[5]}
    found = lexical_search.ranked(frame(spark, texts.items()).coalesce(1),
                                  spark.createDataFrame(list(items.items()), "item_id long, text string"), 10)
    assert sorted(map(tuple, found.collect())) == sorted(expected(texts, items, 10))


def test_odd_tables(spark, repeated, empty):
    items = spark.createDataFrame([(None, BASE), (1, None), (1, BASE)], "item_id long, text string")
    rows = lexical_search.ranked(repeated, items).collect()
    for item in (None, 1):
        own = sorted((r["rank"], r["doc_id"]) for r in rows if r["item_id"] == item)
        assert own == [(1, 1), (2, 1), (3, 3), (4, None)]
    assert lexical_search.ranked(empty, items).count() == lexical_search.ranked(repeated, items.limit(0)).count() == 0
