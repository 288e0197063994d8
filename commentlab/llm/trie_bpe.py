"""BPE encoding that shares the work on common prefixes, and exact decoding.

The last token of a prefix's encoding, together with the encoding of what
comes before that token, gives the whole encoding. So one token per prefix is
enough: the distinct pieces of many texts are walked as a trie, depth first,
and each node gets its last token once for all pieces that pass through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.llm.text_arrays import BLOCK_BYTES, blocks, ranges
from commentlab.llm.tokens import BYTE_PATTERN, ByteBpe, byte_of_char, vocabulary

#: Bytes of text whose new words share one trie.
TRIE_BYTES = 2 << 20


class TrieBpe(ByteBpe):
    """A byte-level encoder whose new chunks go through the trie walk."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self.pattern = regex.compile(BYTE_PATTERN)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        #: Longest token that ends with these four bytes.
        self.reach: dict[bytes, int] = {}
        for token in self.ranks:
            if len(token) > 3:
                self.reach[token[-4:]] = max(len(token), self.reach.get(token[-4:], 0))
        self.halves = self._halves()
        self.merged = {pair: k for k, pair in self.halves.items()}
        self.apart = lru_cache(maxsize=1 << 16)(self._apart)

    def _halves(self) -> dict[int, tuple[int, int]]:
        """The two tokens whose merge makes each longer token."""
        out = {}
        for token, k in self.ranks.items():
            parts = [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 2:
                ranks = [self.ranks.get(a + b, k) for a, b in zip(parts, parts[1:])]
                i = ranks.index(min(ranks))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            if len(parts) == 2:
                out[k] = self.ranks[parts[0]], self.ranks[parts[1]]
        return out

    def _apart(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their bytes stand side by side.

        Goes back in time over the merges that built both tokens. The parts
        that touch at some moment must not have had an earlier merge of their
        own; of equal merges, the one further left comes first.
        """
        until = len(self.ranks) + 1
        while True:
            if self.merged.get((left, right), until) < until:
                return False
            if left > right:
                if left not in self.halves:
                    return True
                until, left = left, self.halves[left][1]
            else:
                if right not in self.halves:
                    return True
                until, right = right + 1, self.halves[right][0]

    def encode_pieces(self, pieces: list[bytes]) -> dict[bytes, list[int]]:
        """Ids of distinct pieces, by a depth-first walk over their trie."""
        out, token_of, apart, reach = {}, self.ranks.get, self.apart, self.reach.get
        last: list[tuple[int, int]] = []  # for each prefix of the current piece: last token, where it begins
        before = b""
        for piece in sorted(pieces):
            shared, most = 0, min(len(piece), len(before))
            while shared < most and piece[shared] == before[shared]:
                shared += 1
            del last[shared:]
            for end in range(shared + 1, len(piece) + 1):
                begin = end - reach(piece[end - 4:end], 3) if end > 3 else 0
                for begin in range(begin if begin > 0 else 0, end):
                    token = token_of(piece[begin:end])
                    if token is not None and (not begin or apart(last[begin - 1][0], token)):
                        last.append((token, begin))
                        break
            ids, end = [], len(piece)
            while end:
                token, end = last[end - 1]
                ids.append(token)
            out[piece] = ids[::-1]
            before = piece
        return out

    def encode_new(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        split = [[p.encode() for p in self.pattern.findall(c.decode())] for c in chunks]
        known = self.encode_pieces(list({p for pieces in split for p in pieces}))
        ids = [[k for p in pieces for k in known[p]] for pieces in split]
        return np.array([k for x in ids for k in x], dtype="<u4"), np.array([len(x) for x in ids], dtype=np.int64)

    def whole(self, text: str) -> np.ndarray:
        parts = self.specials.split(text)  # special tokens stand at the odd places
        split = [[p.encode() for p in self.pattern.findall(part)] for part in parts[::2]]
        known = self.encode_pieces(list({p for pieces in split for p in pieces}))
        ids: list[int] = []
        for k, pieces in enumerate(split):
            ids += [i for p in pieces for i in known[p]]
            ids += [self.special[parts[2 * k + 1]]] if 2 * k + 1 < len(parts) else []
        return np.array(ids, dtype="<u4")


class Decoder:
    """Spells ids out as bytes."""

    def __init__(self, path: str) -> None:
        (ordinary, special), of = vocabulary(path), byte_of_char()
        spelled = {k: bytes(of[c] for c in t) for t, k in ordinary.items()} | {k: t.encode() for t, k in special.items()}
        table = [spelled.get(k, b"") for k in range(max(spelled) + 1)]
        self.spelled = np.frombuffer(b"".join(table), dtype=np.uint8)
        self.widths = np.array([len(t) for t in table], dtype=np.int64)
        self.firsts = np.cumsum(self.widths) - self.widths

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ids stand for, and each id's end in them."""
        ends = np.cumsum(self.widths[ids])
        return self.spelled[ranges(self.firsts[ids], self.widths[ids])], ends


@lru_cache(maxsize=2)
def decoder(path: str) -> Decoder:
    """This worker's decoder, kept between tasks."""
    return Decoder(path)


@lru_cache(maxsize=2)
def trie_bpe(path: str) -> TrieBpe:
    """This worker's encoder, kept between tasks."""
    return TrieBpe(path)


Batches = Iterator[pa.RecordBatch]


def _encode(batches: Batches, tokenizer: str) -> Batches:
    encoder = trie_bpe(tokenizer)
    for batch in batches:
        for first, texts in blocks(batch.column(1), TRIE_BYTES):
            ids, sizes = encoder.encode(texts)
            raw, at = ids.tobytes(), [0, *(4 * np.cumsum(sizes)).tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(texts)),
                 pa.array([raw[a:b] for a, b in zip(at, at[1:])], pa.binary())], names=["doc_id", "ids"])


def _decode(batches: Batches, tokenizer: str) -> Batches:
    spell = decoder(tokenizer)
    for batch in batches:
        for first, rows in blocks(batch.column(1), 2 * BLOCK_BYTES):
            text, ends = spell.decode(rows.data.view("<u4"))
            raw, at = text.tobytes(), np.concatenate(([0], ends))[rows.bounds // 4].tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(rows)), batch.column(1).slice(first, len(rows)),
                 pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])], pa.string())],
                names=["doc_id", "ids", "decoded"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) of every row: the whole text's ids as little-endian unsigned 32-bit bytes.

    NULL and empty texts have no ids. Repeated rows and NULL doc_ids stay.
    """
    return _texts(docs).mapInArrow(lambda batches: _encode(batches, tokenizer), "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, decoded): adds the text of each row's ids; bytes that form no character become U+FFFD."""
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decode(batches, tokenizer), "doc_id long, ids binary, decoded string")


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, decoded) of every row: both steps in one worker, which halves the workers' memory."""
    return _texts(docs).mapInArrow(
        lambda batches: _decode(_encode(batches, tokenizer), tokenizer), "doc_id long, ids binary, decoded string")
