"""Token operators against the tokenizer library itself."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from commentlab.llm import grammar_tokens, packing, trie_bpe
from tests.llm.conftest import TEXTS


def library_ids(folder: str, name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(os.path.join(folder, name)).encode(text or "", add_special_tokens=False).ids


def test_packing(docs, repeated, empty, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    rows = packing.pack(packing.token_pieces(docs, path, 2, 256), 256, ["doc_id", "piece"]).collect()
    sequences: dict[int, list[tuple[int, int]]] = {}
    for k, text in TEXTS.items():
        pieces = sorted((r for r in rows if r["doc_id"] == k), key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist()
        assert ids == library_ids(tokenizers, "byte_bpe_50k.json", text) + [2]
        assert all(r["length"] == 256 for r in pieces[1:])
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= 1 + -(-sum(r["length"] for r in rows) // 256)
    placed = packing.pack(packing.token_pieces(repeated, path, 2, 256), 256, ["doc_id", "piece"]).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in placed}) == len(placed)
    assert packing.pack(packing.token_pieces(empty, path, 2, 256), 256, ["doc_id"]).count() == 0


def test_plan_pairs_large_pieces():
    runs = packing.plan_sequences({60: 2, 40: 2, 35: 1, 5: 1}, 100)
    assert sorted(runs) == [(5, 0, 2, 35), (35, 0, 2, 0), (40, 0, 0, 60), (60, 0, 0, 0)]


def test_trie_codec(docs, repeated, empty, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    for r in trie_bpe.decode_ids(trie_bpe.encode_texts(docs, path), path).collect():
        text = TEXTS[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == library_ids(tokenizers, "byte_bpe_50k.json", text)
        assert r["decoded"] == text
    for frame in (docs, repeated):
        two_steps = trie_bpe.decode_ids(trie_bpe.encode_texts(frame, path), path)
        assert sorted(trie_bpe.encode_and_decode(frame, path).collect(), key=str) == sorted(two_steps.collect(), key=str)
    assert trie_bpe.encode_texts(repeated, path).count() == 7
    assert trie_bpe.decode_ids(trie_bpe.encode_texts(empty, path), path).count() == 0


def test_token_shards(spark, docs, repeated, empty, tokenizers, tmp_path):
    path, start = os.path.join(tokenizers, "word_bpe_49k.json"), 0
    grammar_tokens.write_shards(docs, str(tmp_path / "a"), path, 1)
    shards = spark.read.parquet(str(tmp_path / "a"))
    rows = sorted(grammar_tokens.read_shards(shards).collect(), key=lambda r: r["doc_id"])
    for r, (k, text) in zip(rows, sorted(TEXTS.items()), strict=True):
        ids = library_ids(tokenizers, "word_bpe_49k.json", text) + [1]
        assert (r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (k, start, ids)
        start += len(ids)
    assert sum(len(r["rules"]) for r in shards.collect()) > 0
    shard = shards.first().asDict()
    k = shard["doc_ids"][-1]
    assert grammar_tokens.decode_document(shard, len(shard["doc_ids"]) - 1).tolist() == library_ids(
        tokenizers, "word_bpe_49k.json", TEXTS[k]) + [1]
    for name, frame, n in (("b", repeated, 7), ("c", empty, 0)):
        grammar_tokens.write_shards(frame, str(tmp_path / name), path, 1)
        assert grammar_tokens.read_shards(spark.read.parquet(str(tmp_path / name))).count() == n


@pytest.mark.parametrize("ids", [[5, 5, 5, 5, 5, 5, 5], [1, 2, 1, 2, 1, 2, 1, 2, 3], [0, 0, 7]])
def test_grammar_round_trip(ids):
    last = np.zeros(len(ids), dtype=bool)
    last[[2, -1]] = True
    symbols, _, rules, spans = grammar_tokens.compress(np.array(ids), last, 10, 0)
    assert grammar_tokens.expand(symbols, rules, spans, 10)[0].tolist() == ids


def test_grammar_replaces_every_frequent_pair():
    rng = np.random.default_rng(3)
    for n, kinds, ends in ((100_000, 1, 0), (1, 1, 0), (20_000, 3, 0.01), (20_000, 40, 0.2)):
        ids, last = rng.integers(0, kinds, n), rng.random(n) < ends
        last[-1] = True
        symbols, closes, rules, spans = grammar_tokens.compress(ids, last, 50)
        again, counts = grammar_tokens.expand(symbols, rules, spans, 50)
        assert (again == ids).all() and (np.cumsum(counts)[closes] - 1 == np.flatnonzero(last)).all()
        pairs = symbols[:-1].astype(np.int64) << 32 | symbols[1:]
        _, held = np.unique(pairs[~closes[:-1] & (symbols[:-1] != symbols[1:])], return_counts=True)
        assert held.max(initial=0) < grammar_tokens.LEAST_COUNT
        assert kinds > 1 or len(symbols) < 2 * grammar_tokens.LEAST_COUNT
