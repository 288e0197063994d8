"""Best-fit packing of documents into training sequences of a fixed length.

The plan is made on counts: how many pieces there are of each length says all
that packing needs, and there are at most as many lengths as a sequence has
tokens. Pieces above a third of a sequence are matched in pairs, the longest
first, each with the longest partner that fits; no more than two of them fit
together. Shorter pieces, again the longest first, go into the tightest gap
that holds them. The plan then hands out places by each piece's rank among
the pieces of its length, which Spark numbers without gathering a length in
one task.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlab.llm.text_arrays import blocks
from commentlab.llm.tokens import ByteBpe
from commentlab.session import scratch_path

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of every document, with an end id, in pieces of at most ``capacity``.

    Only longer documents are cut; their first piece takes the remainder, all
    others are full. ``ids`` holds little-endian unsigned 32-bit ids. A NULL or
    empty text gives one piece with the end id alone. Repeated rows give
    repeated pieces, and columns other than doc_id and text are left out.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteBpe(tokenizer)  # goes with its task, as workers live on
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            doc_ids = batch.column(0)
            for first, texts in blocks(batch.column(1)):
                ids, sizes = encoder.encode(texts)
                raw, row, piece, start, length, data = ids.tobytes(), [], [], [], [], []
                stop = np.cumsum(sizes)
                for k, (a, b) in enumerate(zip((stop - sizes).tolist(), stop.tolist())):
                    doc, size = raw[4 * a:4 * b] + end, b - a + 1
                    bounds = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
                    for n, (x, y) in enumerate(zip(bounds, bounds[1:])):
                        row.append(first + k)
                        piece.append(n)
                        start.append(x)
                        length.append(y - x)
                        data.append(doc[4 * x:4 * y])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(data, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Returns runs (length, first rank, first sequence, offset): the pieces of
    that length from that rank on lie at ``offset`` in consecutive sequences.
    """
    left = {s: n for s, n in counts.items() if n}
    given = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> groups (first sequence, how many)
    widths: list[int] = []  # the gaps that have groups, ascending
    opened = 0

    def put(size: int, n: int, sequence: int, offset: int) -> None:
        runs.append((size, given[size], sequence, offset))
        given[size] += n
        left[size] -= n

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(widths, gap)
            gaps[gap].append((first, n))

    large = sorted(s for s in left if 3 * s > capacity)
    while large:
        size = large[-1]
        fit = bisect_left(large, capacity - size + 1) - 1
        partner = large[fit] if fit >= 0 else None
        if partner == size and left[size] == 1:
            partner = large[fit - 1] if fit else None
        n = left[size] if partner is None else left[size] // 2 if partner == size else min(left[size], left[partner])
        put(size, n, opened, 0)
        if partner is not None:
            put(partner, n, opened, size)
        leave(capacity - size - (partner or 0), opened, n)
        opened += n
        large = [s for s in large if left[s]]
    for size in sorted((s for s in left if left[s]), reverse=True):
        rest = []
        while left[size]:
            k = bisect_left(widths, size)
            if k == len(widths):
                n = -(-left[size] // (capacity // size))
                leave(capacity, opened, n)
                opened += n
                continue
            gap = widths[k]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], widths[k]
            each = min(gap // size, left[size])
            full = min(n, left[size] // each)
            for j in range(each):
                put(size, full, first, capacity - gap + j * size)
            rest.append((gap - each * size, first, full))
            leave(gap, first + full, n - full)
        for group in rest:
            leave(*group)
    return runs


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Give every piece a place: adds sequence_id and offset (gapless from 0).

    ``pieces`` needs a ``length`` from 1 to ``capacity`` in each row; ``order``
    names columns that tell its rows apart. Equal rows get places of their own.
    An empty frame stays empty.
    """
    spark = pieces.sparkSession
    path = scratch_path(spark, "pieces")
    pieces.withColumn("_part", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    per_part = stored.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    if any(not s or not 1 <= s <= capacity for s in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    runs = np.array(sorted(plan_sequences(counts, capacity)), dtype=np.int64).reshape(-1, 4)
    starts = runs[:, 0] << 48 | runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(starts, length.to_numpy() << 48 | rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": runs[run, 2] + rank.to_numpy() - runs[run, 1], "offset": runs[run, 3]})

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_part.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    own = Window.partitionBy("length", "_part").orderBy(*order)
    ranked = stored.withColumn("_nth", F.row_number().over(own) - 1).join(firsts, ["length", "_part"])
    placed = ranked.withColumn("_place", place("length", F.col("_first") + F.col("_nth")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
