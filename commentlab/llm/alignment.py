"""Which tokens of two tokenizers cover the same text.

Both tokenizers encode a text in full. Where a token of each ends at the same
byte and the next one begins with a space, the text is cut into windows of a
word or so. A window is known by its token ids alone, and text repeats its
words, so a worker aligns each pair of id tuples once and looks it up from then
on. The links between ids are then counted over the whole corpus.

Documents are handled in blocks. A block numbers its different links, and each
document is stored with the numbers of its own. Only the links, not the
documents, take part in the count, and the counts come back to each block once.
A stored row is one document or one link, so that readers never hold more than
some documents at a time, however many blocks a file has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.llm.text_arrays import Texts, blocks, mix, ranges
from commentlab.llm.tokens import ByteBpe, ChunkEncoder, IdTable
from commentlab.session import scratch_path

#: Bytes of text encoded at once, and in one block.
STEP_BYTES, BLOCK_BYTES = 1 << 19, 1 << 23
#: Window alignments kept per task; beyond that they start afresh with the next block.
MOST_WINDOWS = 200_000
#: Slots in the table of chunks that each encoder keeps.
CHUNK_SLOTS = 1 << 20
#: Documents whose links are counted at once.
COUNT_DOCS = 200
SPACE_MARK = "▁"
#: What follows an id in the text form of groups: more ids, the other side, the next group.
SIGNS = b",|;"

#: A stored row: a document, or a link of its block, which alone has a number ``at``.
STORED = pa.schema({
    "block": pa.int64(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(),
    "n_links": pa.int64(), "groups_sha256": pa.string(), "links": pa.binary(), "at": pa.int32(), "a": pa.int32(),
    "b": pa.int32(), "docs": pa.int64()})
STORED_DDL = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "links binary, at int, a int, b int, docs long")
DOCUMENT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


def stored_rows(block: int, **columns: pa.Array) -> pa.RecordBatch:
    """Rows of ``STORED``; columns not given are NULL."""
    n = len(next(iter(columns.values())))
    columns["block"] = pa.array(np.full(n, block))
    return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in STORED],
                                      schema=STORED)


class PlainByteBpe(ByteBpe):
    """Byte-level BPE to which the strings of special tokens are ordinary text."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self.special = {}

    def spelled(self) -> list[bytes]:
        out = [b""] * len(self.opens)
        for token, k in self.ranks.items():
            out[k] = token
        return out


class PieceBpe(ChunkEncoder):
    """A sentencepiece model over texts that begin with the space it would add itself.

    No piece reaches from a word into the spaces after it, so a chunk is a run
    of spaces with the word behind it.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)

    def spelled(self) -> list[bytes]:
        piece = self.model.id_to_piece
        return [bytes([int(piece(k)[3:-1], 16)]) if self.model.is_byte(k) else piece(k).replace(SPACE_MARK, " ").encode()
                for k in range(self.model.get_piece_size())]

    def chunks(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        opens = texts.data == 32
        opens[1:] &= texts.data[:-1] != 32
        opens[texts.bounds[:-1][texts.bounds[:-1] < len(opens)]] = True
        starts = np.flatnonzero(opens)
        return starts, np.append(starts[1:], len(opens)), np.zeros(len(texts), dtype=bool)

    def encode_new(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # The model adds one space to any text but an empty one.
        ids = self.model.encode([c[1:].decode() for c in chunks], num_threads=1)
        ids = [x if len(c) > 1 else [self.model.piece_to_id(SPACE_MARK)] for x, c in zip(ids, chunks)]
        return np.fromiter(chain.from_iterable(ids), dtype="<u4"), np.fromiter(map(len, ids), dtype=np.int64)


def with_space(texts: Texts) -> Texts:
    """The same texts, all but empty ones with a space before them."""
    sizes = np.diff(texts.bounds)
    bounds = np.concatenate(([0], np.cumsum(sizes + (sizes > 0))))
    data = np.full(int(bounds[-1]), 32, dtype=np.uint8)
    data[ranges(bounds[1:] - sizes, sizes)] = texts.data
    return Texts(data, bounds)


class Spelling:
    """Byte strings by number, one after another in a single array."""

    def __init__(self, strings: list[bytes]) -> None:
        self.sizes = np.array([len(t) for t in strings])
        self.first = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(strings), dtype=np.uint8)

    def spell(self, numbers: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.first[numbers], self.sizes[numbers])]


class Aligner:
    """Aligned windows of one task, by the hash of their ids."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self.encoders = PlainByteBpe(byte_file), PieceBpe(piece_file)
        for encoder in self.encoders:
            encoder.table = IdTable(CHUNK_SLOTS)
        tables = [e.spelled() for e in self.encoders]
        self.spelled = [Spelling(table) for table in tables]
        self.sizes = [t.sizes for t in self.spelled]
        self.spaced = [np.array([t[:1] == b" " for t in table]) for table in tables]
        # Every id with each sign that can follow it.
        self.shown_ids = Spelling([b"%d%c" % (k, sign) for k in range(max(map(len, tables))) for sign in SIGNS])
        self.forget()

    def forget(self) -> None:
        self.number: dict[int, int] = {}
        self.shown: list[bytes] = []
        self.bad = np.zeros(0, dtype=bool)
        self.n_groups, self.first_link, self.n_links, self.links = (np.zeros(0, dtype=np.int64) for _ in range(4))

    def align(self, ids: list[np.ndarray], sizes: list[np.ndarray]) -> None:
        """Add windows, given as the ids of both sides and how many each window has.

        A window is cut at the ends that both sides share, and all ids within
        each part are linked. Both sides of a window have the same length.
        """
        n = len(sizes[0])
        ends = [np.cumsum(table[x]) for table, x in zip(self.sizes, ids)]
        total = int(ends[0][-1])
        of_byte = np.repeat(np.arange(n), np.bincount(np.repeat(np.arange(n), sizes[0]), weights=self.sizes[0][ids[0]], minlength=n).astype(np.int64))
        bad = np.zeros(n, dtype=bool)
        bad[of_byte[self.spelled[0].spell(ids[0]) != self.spelled[1].spell(ids[1])]] = True
        marks = np.zeros((2, total + 1), dtype=bool)
        for mark, end in zip(marks, ends):
            mark[end] = True
        cuts = np.flatnonzero(marks[0] & marks[1])
        groups = [np.searchsorted(cuts, end) for end in ends]
        in_group = [np.bincount(g, minlength=len(cuts)) for g in groups]
        window_of = of_byte[cuts - 1]
        # Each link: every a id of a group with every b id of it.
        partners = in_group[1][groups[0]]
        firsts = (np.cumsum(in_group[1]) - in_group[1])[groups[0]]
        links = np.repeat(ids[0], partners) << 32 | ids[1][ranges(firsts, partners)]
        n_links = np.bincount(window_of, weights=in_group[0] * in_group[1], minlength=n).astype(np.int64)
        # Ids as text: side a of a group, then side b, each id with the sign after it.
        codes = []
        for side, (x, g) in enumerate(zip(ids, groups)):
            closes = np.append(g[1:] != g[:-1], True)
            codes.append(len(SIGNS) * x + np.where(closes, 1 + side, 0))
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        code = np.concatenate(codes)[order]
        widths = np.bincount(window_of[np.concatenate(groups)[order]], weights=self.shown_ids.sizes[code], minlength=n)
        raw, at = self.shown_ids.spell(code).tobytes(), [0, *np.cumsum(widths).astype(np.int64).tolist()]
        self.shown += [raw[a:b] for a, b in zip(at, at[1:])]
        self.bad = np.concatenate([self.bad, bad])
        self.n_groups = np.concatenate([self.n_groups, np.bincount(window_of, minlength=n)])
        self.first_link = np.concatenate([self.first_link, len(self.links) + np.cumsum(n_links) - n_links])
        self.n_links, self.links = np.concatenate([self.n_links, n_links]), np.concatenate([self.links, links])

    def windows(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(tokens of both sides per text, text and number of every window in order); a text whose sides differ has none."""
        spaced = with_space(texts)
        ids, counts, ends = [], [], []
        for encoder, sizes in zip(self.encoders, self.sizes):
            x, n = encoder.encode(spaced)
            ids.append(x.astype(np.int64))
            counts.append(n)
            ends.append(np.bincount(np.repeat(np.arange(len(n)), n), weights=sizes[x], minlength=len(n)).astype(np.int64))
        good = (ends[0] == ends[1]) & (ends[0] == np.diff(spaced.bounds)) & (ends[0] > 0)
        ids = [x[np.repeat(good, n)] for x, n in zip(ids, counts)]
        length = np.where(good, ends[0], 0)
        starts = [np.cumsum(sizes[x]) - sizes[x] for x, sizes in zip(ids, self.sizes)]
        opens, other = (np.zeros(int(length.sum()) + 1, dtype=bool) for _ in range(2))
        opens[starts[0][self.spaced[0][ids[0]]]] = True
        other[starts[1][self.spaced[1][ids[1]]]] = True
        opens &= other
        text_starts = np.cumsum(length) - length
        opens[text_starts[good]] = True
        at = [np.flatnonzero(opens[s]) for s in starts]
        key = np.zeros(len(at[0]), dtype=np.uint64)
        for x, first in zip(ids, at):
            n = np.diff(np.append(first, len(x)))
            place = np.arange(len(x)) - np.repeat(first, n)
            key = mix(key + n.astype(np.uint64)) + (np.add.reduceat(
                mix(x.astype(np.uint64) << np.uint64(32) | place.astype(np.uint64)), first) if len(first) else key)
        kinds, first, kind = np.unique(mix(key), return_index=True, return_inverse=True)
        numbers = np.array([self.number.get(hashed, -1) for hashed in kinds.tolist()], dtype=np.int64)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            numbers[new] = np.arange(len(self.shown), len(self.shown) + len(new))
            self.number.update(zip(kinds[new].tolist(), numbers[new].tolist()))
            sizes = [np.diff(np.append(x, len(i)))[first[new]] for x, i in zip(at, ids)]
            self.align([i[ranges(x[first[new]], n)] for i, x, n in zip(ids, at, sizes)], sizes)
        of = np.searchsorted(text_starts + length, starts[0][at[0]], side="right")
        return np.where(good, counts, 0), of, numbers[kind]


class Block:
    """The documents aligned since the last block was written."""

    def __init__(self, number: int) -> None:
        self.number, self.size, self.rows = number, 0, 0
        self.columns: list[pa.RecordBatch] = []
        self.uses: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, aligner: Aligner, doc_ids: pa.Array, texts: Texts) -> None:
        counts, of, windows = aligner.windows(texts)
        bad = np.bincount(of, weights=aligner.bad[windows], minlength=len(texts)) > 0
        shown = [aligner.shown[w] for w in windows.tolist()]
        edges = np.searchsorted(of, np.arange(len(texts) + 1)).tolist()
        digests = ["" if a == b or wrong else hashlib.sha256(b"".join(shown[a:b])[:-1]).hexdigest()
                   for a, b, wrong in zip(edges, edges[1:], bad.tolist())]
        total = lambda x: np.where(bad, 0, np.bincount(of, weights=x[windows], minlength=len(texts))).astype(np.int64)
        self.columns.append(pa.RecordBatch.from_arrays(
            [doc_ids, *(pa.array(np.where(bad, 0, n)) for n in counts), pa.array(total(aligner.n_groups)),
             pa.array(total(aligner.n_links)), pa.array(digests, pa.string())],
            names=DOCUMENT))
        kept = ~bad[of]
        cells, times = np.unique((self.rows + of[kept]) << 32 | windows[kept], return_counts=True)
        self.uses.append(tuple(x.astype(np.int32) for x in (cells >> 32, cells & 0xFFFFFFFF, times)))
        self.rows, self.size = self.rows + len(texts), self.size + len(texts.data)

    def written(self, aligner: Aligner) -> Iterator[pa.RecordBatch]:
        """The block's documents and its links as rows of ``STORED``.

        A document holds the number of each different link and how often it has it.
        """
        docs, windows, times = (np.concatenate([u[k] for u in self.uses]) for k in range(3))
        self.uses = []
        used, window = np.unique(windows, return_inverse=True)
        sizes = aligner.n_links[used]
        codes, link = np.unique(aligner.links[ranges(aligner.first_link[used], sizes)], return_inverse=True)
        first, held = np.cumsum(sizes) - sizes, np.zeros(len(codes), dtype=np.int64)
        table = pa.Table.from_batches(self.columns)
        for low in range(0, self.rows, COUNT_DOCS):
            n = min(COUNT_DOCS, self.rows - low)
            a, b = np.searchsorted(docs, [low, low + n])
            w = window[a:b]
            cells = np.repeat(docs[a:b].astype(np.int64) - low, sizes[w]) * len(codes) + link[ranges(first[w], sizes[w])]
            order = np.argsort(cells)
            cells, weights = cells[order], np.repeat(times[a:b], sizes[w])[order]
            opens = np.flatnonzero(np.diff(cells, prepend=-1))
            cells = cells[opens]
            own = cells % max(len(codes), 1)
            held += np.bincount(own, minlength=len(codes))
            pairs = np.stack([own, np.add.reduceat(weights, opens) if len(opens) else own], axis=1).astype("<i4")
            edges = pairs.itemsize * 2 * np.searchsorted(cells, np.arange(n + 1) * len(codes))
            packed = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(pairs)])
            part = table.slice(low, n).combine_chunks().to_batches()[0]
            yield stored_rows(self.number, links=packed, **dict(zip(DOCUMENT, part.columns)))
        if len(codes):
            yield stored_rows(self.number, at=pa.array(np.arange(len(codes), dtype=np.int32)), docs=pa.array(held),
                              a=pa.array((codes >> 32).astype(np.int32)), b=pa.array((codes & 0xFFFFFFFF).astype(np.int32)))


def aligned_blocks(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Blocks of aligned documents, see ``STORED``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = Aligner(byte_file, piece_file), TaskContext.get().partitionId() << 32
        block = Block(number)
        for batch in batches:
            for first, texts in blocks(batch.column(1), STEP_BYTES):
                block.add(aligner, batch.column(0).slice(first, len(texts)), texts)
                if block.size >= BLOCK_BYTES:
                    yield from block.written(aligner)
                    block = Block(block.number + 1)
                    if len(aligner.shown) > MOST_WINDOWS:
                        aligner.forget()
        if block.rows:
            yield from block.written(aligner)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, STORED_DDL)


def link_counts(links: DataFrame) -> DataFrame:
    """(a, b, n, best): the documents that hold each link, and whether no other link of ``a`` has more."""
    counts = links.groupBy("a", "b").agg(F.sum("docs").alias("n"))
    return counts.join(counts.groupBy("a").agg(F.max("n").alias("most")), "a").select(
        "a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def with_sums(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one block with the sums over their links, given (at, n, best) of every link of the block."""
    packed = documents["links"].combine_chunks()
    edges = np.concatenate(([0], np.cumsum(pc.binary_length(packed).to_numpy()))) // 8
    link, times = np.frombuffer(b"".join(packed.to_pylist()), "<i4").reshape(-1, 2).T
    documents = documents.select(DOCUMENT)
    for name, column in (("n_best", "best"), ("count_sum", "n")):
        value = np.zeros(len(counts), dtype=np.int64)
        value[counts["at"].to_numpy()] = counts[column].to_numpy()
        total = np.concatenate(([0], np.cumsum(value[link] * times)))
        documents = documents.append_column(name, pa.array(np.diff(total[edges])))
    return documents


def aligned(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every row.

    Side a is a byte-level BPE file, side b a sentencepiece model. Groups are
    the shortest stretches of text that end with a token on both sides, and all
    ids within a group are linked. ``n_best`` counts the links that are the most
    frequent ones of their a id, ``count_sum`` adds up the documents that hold
    each link. The digest is over the groups' ids, ``a1,a2|b1;a3|b2``. NULL and
    empty texts, and texts that a side does not give back byte by byte, have
    zeros and an empty digest. Repeated rows count one by one.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "alignment")
    aligned_blocks(docs, byte_file, piece_file).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    documents, links = stored.filter("at IS NULL"), stored.filter("at IS NOT NULL").select("block", "at", "a", "b", "docs")
    counts = links.join(link_counts(links), ["a", "b"]).select(F.col("block").alias("of_block"), "at", "n", "best")
    return documents.select("block", *DOCUMENT, "links").groupBy("block").cogroup(counts.groupBy("of_block")).applyInArrow(
        with_sums, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
