"""Duplicate operators against brute force over the same small table."""

from __future__ import annotations

import re

import numpy as np
import pytest

from commentlab.llm import exact_dups, line_dups, near_dups
from tests.llm.conftest import BASE, TEXTS, frame


def test_exact_copies(docs, repeated, empty):
    groups: dict[str, list[int]] = {}
    for k, text in TEXTS.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(k)
    expected = {k: (min(g), len(g)) for g in groups.values() for k in g}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dups.copy_groups(docs).collect()} == expected
    kept = exact_dups.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(g) for g in groups.values())
    left = [(r["doc_id"], r["text"]) for r in exact_dups.drop_copies(repeated).collect()]
    assert sorted(left, key=str) == sorted([(1, BASE), (None, "no id"), (2, None)], key=str)
    assert exact_dups.drop_copies(empty).count() == exact_dups.copy_groups(empty).count() == 0


def near_components(width: int) -> dict[int, int]:
    sets = {}
    for k, text in TEXTS.items():
        words = (text or "").encode().lower().split()
        sets[k] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    of = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    of[a] = of[b] = min(of[a], of[b])
    return of


def test_near_copies(docs, repeated, empty):
    for width in (4, 5):
        got = {r["doc_id"]: r["component_id"] for r in near_dups.near_groups(docs, width).collect()}
        assert got == near_components(width)
    left = [(r["doc_id"], r["text"]) for r in near_dups.drop_near_copies(repeated).collect()]
    assert sorted(left, key=str) == sorted([(1, BASE), (2, None), (None, BASE), (None, "no id")], key=str)
    assert near_dups.drop_near_copies(empty).count() == 0


@pytest.mark.parametrize("tile_rows", [1000, 7])
def test_links_in_crowded_buckets(spark, monkeypatch, tile_rows):
    """Every link between two documents that share a bucket is found, however the bucket is cut into tiles."""
    monkeypatch.setattr(near_dups, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(near_dups, "TILE_COLUMNS", 16)
    random = np.random.default_rng(1)
    common = np.arange(1, 41, dtype=np.uint64)
    sets = {k: np.union1d(common[random.permutation(40)[:37]], [np.uint64(100 + k)]) for k in range(30)}
    expected = {(a, b) for a in sets for b in sets if a < b
                and 100 * len(np.intersect1d(sets[a], sets[b])) >= 85 * len(np.union1d(sets[a], sets[b]))}
    assert 0 < len(expected) < 30 * 29 / 2
    rows = spark.createDataFrame([(k, len(s), s.tobytes()) for k, s in sets.items()], "id long, size long, shingles binary")
    crowded = rows.selectExpr("CAST(7 AS LONG) AS bucket", "id")
    links = near_dups.links_without_centre(crowded, spark.createDataFrame([], "id long, component long"), rows, 85)
    assert {(r["a"], r["b"]) for r in links.collect()} == expected
    joined = rows.selectExpr("id", "0L AS component")
    assert near_dups.links_without_centre(crowded, joined, rows, 85).count() == 0


def test_shared_lines(spark, docs, repeated, empty):
    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\f\r").encode().lower().decode()

    holders: dict[str, int] = {}
    for k, text in sorted(TEXTS.items(), reverse=True):
        holders |= {key(line): k for line in (text or "").split("\n")}
    got = {r["doc_id"]: r for r in line_dups.without_shared_lines(docs).collect()}
    for k, text in TEXTS.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or holders[key(line)] == k]
        assert (got[k]["text"], got[k]["n_lines"], got[k]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    many = frame(spark, [(k, "\n".join([f"own line {k} {i}" for i in range(150)] + ["the line all share"] * 2)) for k in range(40)])
    dropped = {r["doc_id"]: r["n_dropped"] for r in line_dups.without_shared_lines(many).collect()}
    assert dropped == {k: 2 * (k > 0) for k in range(40)}
    assert line_dups.without_shared_lines(repeated).count() == 7
    assert line_dups.without_shared_lines(empty).count() == 0
