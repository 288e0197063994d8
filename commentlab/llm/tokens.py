"""Fast, exact BPE encoding of whole texts with public tokenizer files.

A text is cut at white space into chunks whose encodings do not depend on
their neighbours. Natural text repeats its chunks, so each worker encodes a
chunk once and keeps the ids in a bounded table by the chunk's 64-bit hash.
Texts in which a neighbour could matter (runs of white space, special-token
strings) are encoded as a whole.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import cached_property, lru_cache

import numpy as np
import regex
import tiktoken

from commentlab.llm.text_arrays import Texts, ranges, span_hashes

#: Chunks kept per worker process (a power of two); beyond half of it the table starts afresh.
TABLE_SLOTS = 1 << 21

#: The split patterns that the tokenizer files name.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
WORD_END = "</w>"
OTHER_SPACE = regex.compile(r"[^\S ]")
#: First bytes of the white space characters outside ASCII.
WIDE_SPACE = [0xC2, 0xE1, 0xE2, 0xE3]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_of_char() -> dict[str, int]:
    """The byte that each printable stand-in character of a byte-level vocabulary means."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=4)
def vocabulary(path: str) -> tuple[dict[str, int], dict[str, int]]:
    """(ordinary tokens, special tokens) of a tokenizer file, each by its string."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return {t: k for t, k in spec["model"]["vocab"].items() if t not in special}, special


class IdTable:
    """Token ids by 64-bit key: a hash table with open addressing, all in numpy."""

    def __init__(self, slots: int = TABLE_SLOTS) -> None:
        self.slots = slots
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(self.slots, dtype=np.uint64)  # 0: free
        self.first = np.zeros(self.slots, dtype=np.int64)
        self.count = np.zeros(self.slots, dtype=np.int32)
        self.pool = np.zeros(1 << 16, dtype="<u4")
        self.used = self.held = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 where it is absent."""
        slot = (keys & np.uint64(self.slots - 1)).astype(np.int64)
        found = self.keys[slot]
        slot[found == 0] = -1
        rest = np.flatnonzero((found != keys) & (found != 0))
        while len(rest):
            slot[rest] = (slot[rest] + 1) % self.slots
            found = self.keys[slot[rest]]
            slot[rest[found == 0]] = -1
            rest = rest[(found != keys[rest]) & (found != 0)]
        return slot

    def add(self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Put in distinct absent keys; their ids lie one after another in ``ids``."""
        if 2 * (self.held + len(keys)) > self.slots:
            slots = self.slots
            while 2 * len(keys) > slots:  # one very long text
                slots *= 2
            self.slots = slots
            self.clear()
        if self.used + len(ids) > len(self.pool):
            self.pool = np.resize(self.pool, 2 * (self.used + len(ids)))
        self.pool[self.used:self.used + len(ids)] = ids
        first = self.used + np.cumsum(counts) - counts
        self.used, self.held = self.used + len(ids), self.held + len(keys)
        rest, slot = np.arange(len(keys)), (keys & np.uint64(self.slots - 1)).astype(np.int64)
        while len(rest):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[rest[free]]
            won = self.keys[slot] == keys[rest]  # of several keys for a slot, the last one stays
            self.first[slot[won]], self.count[slot[won]] = first[rest[won]], counts[rest[won]]
            rest, slot = rest[~won], (slot[~won] + 1) % self.slots


class ChunkEncoder:
    """Encodes blocks of texts through a table of chunks."""

    def __init__(self) -> None:
        self.table = IdTable()

    def chunks(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, ends) of the chunks, and which texts have to be encoded as a whole."""
        raise NotImplementedError

    def encode_new(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct chunks one after another, and how many each has."""
        raise NotImplementedError

    def whole(self, text: str) -> np.ndarray:
        """Ids of a text encoded in one piece."""
        raise NotImplementedError

    def keyed(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """(starts, ends, texts, keys) of the chunks to look up, and the texts to encode as a whole."""
        starts, ends, odd = self.chunks(texts)
        of = texts.text_of(starts)
        if odd.any():
            plain = ~odd[of]
            starts, ends, of = starts[plain], ends[plain], of[plain]
        return starts, ends, of, span_hashes(texts.data, starts, ends) | np.uint64(1), odd

    def unknown(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> dict[int, bytes]:
        """The chunks that the table lacks, by key."""
        rows = np.flatnonzero(self.table.find(keys) < 0)
        new, first = np.unique(keys[rows], return_index=True)
        raw = texts.data.tobytes() if len(new) else b""
        return {k: raw[a:b] for k, a, b in zip(new.tolist(), starts[rows[first]].tolist(), ends[rows[first]].tolist())}

    def add(self, chunks: dict[int, bytes]) -> None:
        if chunks:
            self.table.add(np.fromiter(chunks, np.uint64, len(chunks)), *self.encode_new(list(chunks.values())))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another (unsigned 32-bit), and the number in each text."""
        starts, ends, of, keys, odd = self.keyed(texts)
        slot = self.table.find(keys)
        while (slot < 0).any():  # again if the table started afresh
            self.add(self.unknown(texts, starts, ends, keys))
            slot = self.table.find(keys)
        counts = self.table.count[slot].astype(np.int64)
        ids = self.table.pool[ranges(self.table.first[slot], counts)]
        sizes = np.bincount(of, weights=counts, minlength=len(texts)).astype(np.int64)
        if not odd.any():
            return ids, sizes
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        for k in np.flatnonzero(odd):
            parts[k] = self.whole(texts.raw(k).decode())
            sizes[k] = len(parts[k])
        return np.concatenate(parts), sizes


class ByteBpe(ChunkEncoder):
    """Byte-level BPE whose tokens may begin with one space; a chunk begins at each space."""

    def __init__(self, path: str) -> None:
        super().__init__()
        ordinary, self.special = vocabulary(path)
        of = byte_of_char()
        self.ranks = {bytes(of[c] for c in token): k for token, k in ordinary.items()}
        self.opens = np.zeros(max([*self.ranks.values(), *self.special.values()]) + 1, dtype=bool)
        self.opens[[k for token, k in self.ranks.items() if token[:1] == b" "]] = True

    @cached_property
    def bpe(self) -> tiktoken.Encoding:
        """Made on first use, as encoders with their own merging never need it."""
        return tiktoken.Encoding("byte_bpe", pat_str=BYTE_PATTERN, mergeable_ranks=self.ranks,
                                 special_tokens=self.special)

    def whole(self, text: str) -> np.ndarray:
        return np.asarray(self.bpe.encode(text, allowed_special="all"), dtype="<u4")

    def chunks(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, bounds = texts.data, texts.bounds
        filled = bounds[:-1][bounds[:-1] < bounds[1:]]
        opens = data == 32
        # A space before white space or at a text's end belongs to a longer run.
        after = np.full(len(data), 32, dtype=np.uint8)
        after[:-1] = data[1:]
        after[bounds[1:][bounds[1:] > 0] - 1] = 32
        odd = np.zeros(len(texts), dtype=bool)
        runs = np.flatnonzero(opens & _RUN[after])
        odd[texts.text_of(runs)] = True
        raw = data.tobytes()
        for token in self.special:
            at = raw.find(token.encode())
            while at >= 0:
                odd[texts.text_of(np.array([at]))] = True
                at = raw.find(token.encode(), at + 1)
        opens[filled] = True
        starts = np.flatnonzero(opens)
        return starts, np.append(starts[1:], len(data)), odd

    def encode_new(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(len(chunks), dtype=np.int64)
        heads = [k for k, c in enumerate(chunks) if c[:1] != b" "]
        later = [k for k, c in enumerate(chunks) if c[:1] == b" "]
        # Only the first token of a later chunk begins with a space.
        ids = self.bpe.encode_to_numpy(b"".join(chunks[k] for k in later).decode(), disallowed_special=())
        begins = np.flatnonzero(self.opens[ids]) if later else np.zeros(0, np.int64)
        counts[later] = np.diff(np.append(begins, len(ids)))
        own = [self.bpe.encode_to_numpy(chunks[k].decode(), disallowed_special=()) for k in heads]
        counts[heads] = [len(x) for x in own]
        out = np.empty(int(counts.sum()), dtype="<u4")
        first = np.cumsum(counts) - counts
        out[ranges(first[later], counts[later])] = ids
        for k, x in zip(heads, own):
            out[first[k]:first[k] + len(x)] = x
        return out, counts


_RUN = np.zeros(256, dtype=bool)
_RUN[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32, *WIDE_SPACE]] = True


class WordBpe(ChunkEncoder):
    """Lower-casing BPE that drops white space and marks the ends of words; a chunk is a word.

    The word-end mark is written as a NUL character, so that the byte-pair
    merges can run on plain bytes. Words that hold a NUL, unusual white space
    or a special-token string are left to the tokenizer library itself.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        ordinary, self.special = vocabulary(path)
        of = byte_of_char()
        ranks = {}
        for token, k in ordinary.items():
            ends = token.endswith(WORD_END)
            ranks[bytes(of[c] for c in (token[:-len(WORD_END)] if ends else token)) + b"\0" * ends] = k
        self.space = ranks[b" "]
        self.pieces = regex.compile(WORD_PATTERN)
        self.bpe = tiktoken.Encoding("word_bpe", pat_str=r"[^\x00 ]+\x00| ", mergeable_ranks=ranks, special_tokens={})

    def whole(self, text: str) -> np.ndarray:
        return np.asarray(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def chunks(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return *texts.words(), np.zeros(len(texts), dtype=bool)

    def encode_new(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text = b" ".join(chunks).decode()
        if OTHER_SPACE.search(text) or "\0" in text or any(s in text for s in self.special):
            ids = [self.whole(c.decode()) for c in chunks]
            return np.concatenate(ids), np.array([len(x) for x in ids], dtype=np.int64)
        if not text.isascii():
            # One code point at a time: a sigma at a word's end is not treated apart.
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
        marked = self.pieces.sub("\\g<0>\0", text.lower()) + " "
        ids = self.bpe.encode_to_numpy(marked, disallowed_special=())
        ends = np.flatnonzero(ids == self.space)
        return ids[ids != self.space].astype("<u4"), np.diff(ends, prepend=-1) - 1


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """This worker's encoder for a file with word ends, kept between tasks."""
    return WordBpe(path)
