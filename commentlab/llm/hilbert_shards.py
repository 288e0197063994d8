"""Shards whose files follow a Hilbert curve through the documents' metadata.

Each metadata column is one dimension, cut into buckets of about equally many
rows. The curve visits every cell of that grid and steps only to neighbouring
cells, so a run of it covers a small range in all dimensions at once. Rows are
sorted along the curve and cut into shards of equal row counts. A filter on any
of the columns then skips most files and row groups by their minima and maxima.

Everything is built from DataFrame functions. Texts are shuffled once, and only
bucket edges and one row per partition pass through the driver.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from commentlab.session import scratch_path

#: Bits per dimension: 32 buckets each.
BITS = 5
#: Bytes of a string, after what all values begin with, that decide its bucket.
STRING_BYTES = 6
#: Room for the walk's state below the curve index.
STATE_BITS = 16
#: Spark numbers the rows of a partition in the lower 33 bits, the partition above them.
PLACE_BITS = 33


def curve_steps(n: int) -> list[int]:
    """How the curve runs through the 2**n halves of a cell, for each way it can lie in the cell.

    A way is an entry corner and a direction. Entry ``way * 2**n + half`` holds
    the half's place on the curve, and above it the way the curve lies in that half.
    """
    size = 1 << n
    turn = lambda x, k: (x << k % n | x >> (n - k % n)) & (size - 1)
    gray = lambda x: x ^ x >> 1
    place = {gray(w): w for w in range(size)}
    ones = lambda x: (~x & x + 1).bit_length() - 1  # set bits at the lower end
    steps = []
    for way in range(n * size):
        corner, direction = way % size, way // size
        for half in range(size):
            w = place[turn(half ^ corner, n - (direction + 1) % n)]
            enter = gray((w - 1) // 2 * 2) if w else 0
            along = ones(w if w % 2 else w - 1) % n if w else 0
            inner = (direction + along + 1) % n * size + (corner ^ turn(enter, direction + 1))
            steps.append(inner << n | w)
    return steps


def curve_index(buckets: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of the cell with these bucket numbers (each below 2**bits)."""
    n = len(buckets)
    steps = F.array(*map(F.lit, curve_steps(n)))
    halves = F.array(*(reduce(lambda a, b: a.bitwiseOR(b), (
        F.shiftleft(F.shiftright(b.cast("long"), level).bitwiseAND(F.lit(1)), k) for k, b in enumerate(buckets)))
        for level in reversed(range(bits))))

    def descend(at: Column, half: Column) -> Column:
        way = at.bitwiseAND(F.lit((1 << STATE_BITS) - 1))
        step = F.get(steps, (F.shiftleft(way, n) + half).cast("int")).cast("long")
        place = F.shiftleft(F.shiftright(at, STATE_BITS), n) + step.bitwiseAND(F.lit((1 << n) - 1))
        return F.shiftleft(place, STATE_BITS) + F.shiftright(step, n)

    return F.shiftright(F.aggregate(halves, F.lit(0).cast("long"), descend), STATE_BITS)


def numbers(docs: DataFrame, dimensions: list[str]) -> list[Column]:
    """Each dimension as a number that orders its values.

    Strings are compared by their first bytes after the prefix that all of them share.
    """
    strings = [c for c in dimensions if isinstance(docs.schema[c].dataType, StringType)]
    bounds = docs.agg(F.lit(0), *(f(F.encode(c, "utf-8")).alias(f"{name}{k}") for k, c in enumerate(strings)
                                  for name, f in (("min", F.min), ("max", F.max)))).first()

    def number(c: str) -> Column:
        if c not in strings:
            return F.col(c).cast("double")
        k = strings.index(c)
        ends = [bytes(bounds[f"{name}{k}"] or b"") for name in ("min", "max")]
        rest = F.hex(F.substring(F.encode(c, "utf-8"), 1 + len(os.path.commonprefix(ends)), STRING_BYTES))
        return F.conv(F.rpad(rest, 2 * STRING_BYTES, "0"), 16, 10).cast("double")

    return [number(c) for c in dimensions]


def along_curve(docs: DataFrame, dimensions: list[str], bits: int = BITS) -> DataFrame:
    """(row, curve): every row as a struct, and its place on the curve.

    Each dimension is cut at its quantiles. NULL goes to the first bucket, and
    a value held by many rows fills a bucket alone.
    """
    values = numbers(docs, dimensions)
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    edges = docs.agg(*(F.percentile_approx(v, shares, 10_000).alias(f"d{k}") for k, v in enumerate(values))).first()
    names = [f"d{k}" for k in range(len(dimensions))]
    # Step by step, so that no expression is computed again for every edge and every bit.
    valued = docs.select(F.struct("*").alias("row"), *(v.alias(d) for d, v in zip(names, values)))
    bucket = lambda d: reduce(lambda a, b: a + b, ((F.col(d) >= e).cast("int") for e in edges[d] or [0.0]))
    return valued.select("row", *(F.coalesce(bucket(d), F.lit(0)).alias(d) for d in names)).select(
        "row", curve_index([F.col(d) for d in names], bits).alias("curve"))


def write_shards(docs: DataFrame, folder: str, dimensions: list[str], n_shards: int = 16) -> None:
    """Write the documents to a new folder in ``n_shards`` shards along the curve.

    Adds ``shard``, a partition of the folder, and ``slot``, the place within
    the shard from 0 on; columns of these names in ``docs`` are replaced. Row
    counts of shards differ by one at most. Within a cell rows are sorted by
    doc_id, NULL first; repeated rows follow one another. Texts of any length,
    empty and NULL ones count as one row each. An empty table gives no shards.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "curve-order")
    docs = docs.drop("shard", "slot")
    order = ["curve", "row.doc_id", "hash"]
    rows = along_curve(docs, dimensions).withColumn("hash", F.xxhash64("row.text"))
    # The row numbers are fixed once they are written, even if a task runs again.
    rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "row", F.monotonically_increasing_id().alias("place")).write.parquet(path)
    ordered = spark.read.parquet(path).withColumn("run", F.shiftright("place", PLACE_BITS))
    runs = ordered.groupBy("run").agg(F.count("*").alias("n"))
    total = runs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # One row per partition.
    earlier = runs.select("run", (F.sum("n").over(Window.orderBy("run")) - F.col("n")).alias("before"))
    at = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    placed = ordered.join(F.broadcast(earlier), "run").select("row", at.alias("at")).withColumn(
        "shard", F.expr(f"CAST(((at + 1) * {n_shards} - 1) DIV {max(total, 1)} AS INT)"))
    placed.select("row.*", "shard", F.expr(f"at - (CAST(shard AS LONG) * {total}) DIV {n_shards}").alias("slot")) \
        .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def read_shards(docs: DataFrame, folder: str) -> DataFrame:
    """The shards written from ``docs``; works for a folder without shards, too."""
    schema = docs.drop("shard", "slot").schema.add("slot", LongType()).add("shard", IntegerType())
    return docs.sparkSession.read.schema(schema).parquet(folder)
