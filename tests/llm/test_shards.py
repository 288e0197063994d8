"""Shards along a Hilbert curve: the curve itself, shard sizes, and how much a filter can skip."""

from __future__ import annotations

import itertools
import zlib

import pytest
from pyspark.sql import functions as F

from commentlab.llm import corpus, hilbert_shards
from tests.llm.conftest import TEXTS, frame


@pytest.mark.parametrize("n, bits", [(1, 4), (2, 3), (3, 2)])
def test_neighbours_on_the_curve_are_neighbouring_cells(spark, n, bits):
    cells = list(itertools.product(range(1 << bits), repeat=n))
    names = [f"c{k}" for k in range(n)]
    rows = spark.createDataFrame(cells, ", ".join(f"{c} int" for c in names)).select(
        F.array(*names).alias("cell"), hilbert_shards.curve_index([F.col(c) for c in names], bits).alias("at"))
    path = [r["cell"] for r in sorted(rows.collect(), key=lambda r: r["at"])]
    assert sorted(r["at"] for r in rows.collect()) == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in itertools.pairwise(path))


def test_shards_hold_every_row_once(spark, docs, repeated, empty, tmp_path):
    clashing = docs.withColumns({"shard": F.lit("own"), "slot": F.lit(1), "row": F.lit(2), "place": F.lit(3)})
    for name, table in (("a", clashing), ("b", repeated), ("c", empty)):
        folder = str(tmp_path / name)
        hilbert_shards.write_shards(table, folder, ["lang", "source", "n_chars", "doc_id"], 4)
        found = hilbert_shards.read_shards(table, folder)
        assert sorted(found.select("doc_id", "text").collect(), key=str) == sorted(
            table.select("doc_id", "text").collect(), key=str)
        slots = {}
        for r in found.collect():
            slots.setdefault(r["shard"], []).append(r["slot"])
        n = table.count()
        assert sorted(map(len, slots.values())) == sorted(x for k in range(4) if (x := (k + 1) * n // 4 - k * n // 4))
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_shard_covers_a_small_part_of_each_dimension(spark, tmp_path):
    rows = spark.range(4096).selectExpr(
        "id AS doc_id", "'text' AS text", "concat('s', lpad(CAST(hash(id) & 63 AS STRING), 2, '0')) AS source",
        "CAST(hash(id, 1) & 1023 AS LONG) AS n_chars")
    hilbert_shards.write_shards(rows, str(tmp_path / "s"), ["source", "n_chars"])
    spans = hilbert_shards.read_shards(rows, str(tmp_path / "s")).groupBy("shard").agg(
        F.count_distinct("source").alias("sources"), (F.max("n_chars") - F.min("n_chars")).alias("length")).collect()
    assert len(spans) == 16
    # Sorted by one column alone, every shard would span the whole range of the other one.
    assert sum(s["sources"] / 64 + s["length"] / 1024 for s in spans) / 16 < 0.7


def test_listing_of_the_shards(spark, docs, monkeypatch):
    monkeypatch.setattr(corpus, "documents", lambda *_: docs)
    rows = {r["doc_id"]: r for r in corpus.sharded_documents(spark, "").collect()}
    for k, text in TEXTS.items():
        data = (text or "").encode()
        assert (rows[k]["size"], rows[k]["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        assert (rows[k]["law"], rows[k]["grown_shard"]) == ("rows", None)
    assert {r["shard"] for r in rows.values()} == set(range(16))
