"""Token alignment against a direct one over whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from commentlab.llm import alignment
from commentlab.llm.tokens import byte_of_char
from tests.llm.conftest import TEXTS, frame, prose

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
MORE = {20: "  two  spaces \n\n and a tab\t. ", 21: "a▁b", 22: "<s>plain</s> <0x41><|endoftext|>", 23: " ", 24: "日本語のテキスト 🙂🙂",
        25: "Ünïcödé wörds, don't they're 12345 67", 26: prose(40, 300), 27: " a"}


def groups(folder: str, texts: dict) -> dict[int, list[tuple[list[int], list[int]]]]:
    """Groups of (a ids, b ids) per text; none where a side does not give the text back."""
    a, b = Tokenizer.from_file(os.path.join(folder, FILES[0])), sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder, FILES[1]))
    a.encode_special_tokens = True
    of, out = byte_of_char(), {}
    for k, text in texts.items():
        out[k] = []
        if not text:
            continue
        sides = []
        ids = a.encode(" " + text, add_special_tokens=False).ids
        sides.append([(i, bytes(of[c] for c in a.id_to_token(i))) for i in ids])
        sides.append([(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
                      for i in b.encode(text) for p in [b.id_to_piece(i)]])
        if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
            continue
        ends = []
        for side in sides:
            at = 0
            ends.append([at := at + len(t) for _, t in side])
        cuts = sorted(set(ends[0]) & set(ends[1]))
        out[k] = [tuple([i for (i, _), e in zip(side, own) if low < e <= high] for side, own in zip(sides, ends))
                  for low, high in zip([0, *cuts], cuts)]
    return out


@pytest.mark.parametrize("block_bytes", [1 << 25, 1000])
def test_alignment(spark, tokenizers, monkeypatch, block_bytes):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(alignment, "STEP_BYTES", block_bytes // 8)
    texts = {k: t for k, t in TEXTS.items() if k != 8} | MORE
    expected = groups(tokenizers, texts)
    links = {k: Counter((x, y) for a, b in g for x in a for y in b) for k, g in expected.items()}
    held = Counter(pair for found in links.values() for pair in found)
    most: dict[int, int] = {}
    for (a, _), n in held.items():
        most[a] = max(most.get(a, 0), n)
    rows = alignment.aligned(frame(spark, texts.items()).repartition(2), *(os.path.join(tokenizers, f) for f in FILES)).collect()
    assert len(rows) == len(texts)
    assert not expected[21] and expected[22] and expected[24]
    for r in rows:
        g, own = expected[r["doc_id"]], links[r["doc_id"]]
        shown = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        assert r.asDict() == {
            "doc_id": r["doc_id"], "n_a": sum(len(a) for a, _ in g), "n_b": sum(len(b) for _, b in g), "n_groups": len(g),
            "n_links": sum(own.values()), "groups_sha256": hashlib.sha256(shown.encode()).hexdigest() if g else "",
            "n_best": sum(n for p, n in own.items() if held[p] == most[p[0]]),
            "count_sum": sum(n * held[p] for p, n in own.items())}


def test_odd_tables(docs, repeated, empty, tokenizers):
    files = [os.path.join(tokenizers, f) for f in FILES]
    rows = alignment.aligned(repeated, *files).collect()
    assert sorted(((r["doc_id"], r["n_groups"] > 0) for r in rows), key=str) == sorted(
        [(1, True), (1, True), (None, True), (None, True), (2, False), (2, False), (3, True)], key=str)
    assert alignment.aligned(empty, *files).count() == 0
    assert alignment.aligned(docs, *files).filter("n_groups > 60000").count() == 1


def test_stored_rows_do_not_grow_with_their_block(spark, tokenizers):
    """Readers load many rows at once, so none may hold more than one document."""
    texts = {k: prose(k, 300) for k in range(60)}
    rows = alignment.aligned_blocks(frame(spark, texts.items()).coalesce(1), *(os.path.join(tokenizers, f) for f in FILES)).collect()
    documents = [r for r in rows if r["at"] is None]
    assert len({r["block"] for r in rows}) == 1 and sorted(r["doc_id"] for r in documents) == sorted(texts)
    assert max(len(r["links"]) for r in documents) < 5 * max(map(len, texts.values()))
