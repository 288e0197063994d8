"""Token ids in compressed shards that can be read from any document on.

A shard holds the ids of consecutive documents in doc_id order. Its most
frequent pairs of neighbouring ids are replaced by new symbols, again and
again (Re-Pair); each new symbol's rule and the number of ids that it stands
for are stored with the shard. Pairs never reach across documents, so a
document can be decoded from its own symbols and the rules alone.

The files are Parquet tables with one row per shard:

========== ====================================================================
part       number of the range of doc_ids that the shard belongs to
shard      number of the shard within its part
start      ids in the part's earlier shards
n_ids      ids in this shard
doc_ids    its documents, ascending
symbols_at where each document's symbols begin, and their total
symbols    little-endian unsigned 32-bit symbols; below ``base`` they are ids
rules      pairs of symbols: rule k makes the symbol ``base + k``
spans      ids that each rule stands for
base       the first symbol that is not an id
========== ====================================================================
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlab.llm.text_arrays import blocks, ranges
from commentlab.llm.tokens import word_bpe

#: Bytes of text per shard.
SHARD_BYTES = 4 << 20
#: A pair is replaced while a shard holds it this often. Rules for rarer pairs take more room than they save.
LEAST_COUNT = 16

SHARDS = ("part int, shard int, start long, n_ids long, doc_ids array<long>, symbols_at array<long>, "
          "symbols binary, rules binary, spans binary, base int")


def _grouped(pairs: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs in ascending order, and where each one was; equal pairs keep their order."""
    width = len(pairs).bit_length()
    if bits + width > 64:  # a shard with one enormous text
        order = np.argsort(pairs, kind="stable")
        return pairs[order], order
    # Sorting plain numbers that carry their place is several times faster than argsort.
    tagged = np.sort(pairs << np.uint64(width) | np.arange(len(pairs), dtype=np.uint64))
    return tagged >> np.uint64(width), (tagged & np.uint64((1 << width) - 1)).astype(np.int64)


def _compatible(parts: np.ndarray) -> list[int]:
    """Pairs to replace in one turn, earlier ones first: none shares a symbol with another's other side."""
    side: dict[int, str] = {}
    chosen = []
    for k, (left, right) in enumerate(parts.tolist()):
        if left == right:
            fits = left not in side
            roles = {left: "both"}
        else:
            fits = side.get(left, "left") == "left" and side.get(right, "right") == "right"
            roles = {left: "left", right: "right"}
        if fits:
            side |= roles
            chosen.append(k)
    return chosen


def compress(ids: np.ndarray, last: np.ndarray, base: int,
             least_count: int = LEAST_COUNT) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair over one shard. ``last`` marks each document's last id.

    Returns (symbols, their ``last`` marks, rules, spans). Each turn replaces
    frequent pairs, the most frequent first, until none is left. A rare pair
    never becomes frequent again, so later turns count only pairs that were
    frequent before or hold a new symbol.
    """
    symbols, last, rules, spans = ids.astype(np.uint64), last.copy(), [], np.ones(base, dtype=np.int64)
    counted = ~last  # positions whose pair may be frequent
    while True:
        at = np.flatnonzero(counted)
        bits = len(spans).bit_length()
        pairs, order = _grouped(symbols[at] << np.uint64(bits) | symbols[at + 1], 2 * bits)
        at = at[order]
        firsts = np.flatnonzero(np.diff(pairs, prepend=~pairs[:1]))
        counts = np.diff(firsts, append=len(pairs))
        frequent = np.flatnonzero(counts >= least_count)
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")]
        kinds = pairs[firsts[frequent]]
        parts = np.column_stack([kinds >> np.uint64(bits), kinds & np.uint64((1 << bits) - 1)]).astype(np.int64)
        chosen = _compatible(parts)
        if not chosen:
            break
        names = np.zeros(len(counts), dtype=np.uint64)
        names[frequent[chosen]] = np.arange(len(spans), len(spans) + len(chosen))
        rules.append(parts[chosen])
        spans = np.concatenate([spans, spans[parts[chosen]].sum(axis=1)])

        counted[:] = False
        counted[at[np.repeat(counts >= least_count, counts)]] = True
        made = np.repeat(names, counts)
        at, made = at[made > 0], made[made > 0]
        # In a run of one symbol, pairs overlap: every second one is replaced.
        place, overlaps = np.arange(len(at)), np.diff(at, prepend=-2) == 1
        apart = (place - np.maximum.accumulate(np.where(overlaps, 0, place))) % 2 == 0
        at, made = at[apart], made[apart]
        symbols[at], last[at] = made, last[at + 1]
        counted[at] = counted[at - 1] = True
        counted &= ~last
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols, last, counted = symbols[keep], last[keep], counted[keep]
    table = np.concatenate(rules) if rules else np.zeros((0, 2), dtype=np.int64)
    return symbols.astype("<u4"), last, table.astype("<u4"), spans[base:].astype("<u4")


def expand(symbols: np.ndarray, rules: np.ndarray, spans: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids that symbols stand for, and how many each one gives."""
    spelled = [np.zeros(0, "<u4")] * len(rules)
    of = lambda s: spelled[s - base] if s >= base else np.array([s], dtype="<u4")
    for k, (left, right) in enumerate(rules.tolist()):
        spelled[k] = np.concatenate([of(left), of(right)])
    pool = np.concatenate([np.arange(base, dtype="<u4"), *spelled])
    counts = np.concatenate([np.ones(base, dtype=np.int64), spans.astype(np.int64)])
    firsts = np.cumsum(counts) - counts
    return pool[ranges(firsts[symbols], counts[symbols])], counts[symbols]


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode whole texts, add ``end_id`` to each and write them to a new folder of shards.

    NULL and empty texts hold the end id alone. Rows with equal doc_ids follow
    one another; NULL doc_ids come first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_bpe(tokenizer)
        base = 1 + max(end_id, *encoder.special.values(), *encoder.bpe._mergeable_ranks.values())
        part, shard, start = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for first, texts in blocks(batch.column(1), SHARD_BYTES):
                ids, sizes = encoder.encode(texts)
                ends = np.cumsum(sizes + 1)
                whole = np.full(int(ends[-1]), end_id, dtype="<u4")
                last = np.zeros(len(whole), dtype=bool)
                last[ends - 1] = True
                whole[~last] = ids
                symbols, closes, rules, spans = compress(whole, last, base)
                at = np.concatenate(([0], np.flatnonzero(closes) + 1))
                row = [part, shard, start, len(whole), batch.column(0).slice(first, len(texts)).to_pylist(), at.tolist(),
                       symbols.tobytes(), rules.tobytes(), spans.tobytes(), base]
                yield pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, row))], schema=SCHEMA)
                shard, start = shard + 1, start + len(whole)

    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id").mapInArrow(run, SHARDS).write.option("compression", "zstd").parquet(path)


SCHEMA = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("symbols_at", pa.list_(pa.int64())), ("symbols", pa.binary()),
                    ("rules", pa.binary()), ("spans", pa.binary()), ("base", pa.int32())])


def decode_document(shard: dict, k: int) -> np.ndarray:
    """The ids of the k-th document of one shard row, without decoding the others."""
    rules, spans = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2), np.frombuffer(shard["spans"], "<u4")
    a, b = shard["symbols_at"][k:k + 2]
    return expand(np.frombuffer(shard["symbols"], "<u4")[a:b], rules, spans, shard["base"])[0]


def read_shards(shards: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document; ``start`` counts the ids of all documents before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                x = {name: batch.column(name)[row] for name in batch.schema.names}
                binary = lambda name: np.frombuffer(x[name].as_buffer() or b"", "<u4")
                ids, counts = expand(binary("symbols"), binary("rules").reshape(-1, 2), binary("spans"), x["base"].as_py())
                ends = np.concatenate(([0], np.cumsum(counts)))[x["symbols_at"].values.to_numpy()]
                raw, at = ids.tobytes(), (4 * ends).tolist()
                yield pa.RecordBatch.from_arrays(
                    [x["doc_ids"].values, pa.array(ends[:-1] + x["start"].as_py() + x["before"].as_py()),
                     pa.array([raw[a:b] for a, b in zip(at, at[1:])], pa.binary())], names=["doc_id", "start", "ids"])

    # One row per part: the sum over earlier parts needs no more than that.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return shards.join(parts, "part").mapInArrow(run, "doc_id long, start long, ids binary")
