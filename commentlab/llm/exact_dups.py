"""Exact duplicates by digest, with a perfect-hash index over the documents already known.

The index is cut into shards by digest. In a shard, a minimal perfect hash
gives each known digest a slot of its own; the slot holds the full digest, the
document that stays for it and how many rows share it. New digests are looked
up there and compared byte by byte: those found are repeats of known documents,
the others are grouped among themselves. Only digests are shuffled, one per
distinct text, so that no group of copies is gathered anywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlab.llm.text_arrays import mix
from commentlab.session import scratch_path

#: Digests per index shard, on average.
SHARD_DIGESTS = 50_000
DIGEST = 32
INDEX = "shard long, n long, sizes array<long>, bits binary, digests binary, winners binary, counts binary"


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of a text whose runs of ASCII white space are single spaces; NULL counts as empty."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(plain, 256))


def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Position of each digest (rows of four 64-bit words) in a level's bit array."""
    h = np.full(len(digests), level, dtype=np.uint64)
    for k in range(4):
        h = mix(h + digests[:, k])
    return (h % np.uint64(size)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Bit arrays, one per level, in which every distinct digest has a set bit of its own.

    A digest that shares its position with others moves on to the next level.
    Its slot is the number of set bits before its own.
    """
    sizes, levels, rest = [], [], digests
    while len(rest):
        at = _place(rest, len(sizes), size := 2 * len(rest))
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        rest = rest[~alone[at]]
    return sizes, np.concatenate(levels) if levels else np.zeros(0, dtype=bool)


def slots(digests: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """Slot of each digest, -1 where no bit is set; a digest outside the set may get any slot."""
    rank, out, rest, start = np.cumsum(bits) - 1, np.full(len(digests), -1), np.arange(len(digests)), 0
    for level, size in enumerate(sizes):
        at = start + _place(digests[rest], level, size)
        out[rest[bits[at]]] = rank[at[bits[at]]]
        rest, start = rest[~bits[at]], start + size
    return out


def _words(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), dtype=np.uint64).reshape(-1, DIGEST // 8)


def groups_of(rows: DataFrame, n_shards: int) -> DataFrame:
    """(shard, digest, winner, n): the smallest doc_id and the number of rows of each digest."""
    return rows.groupBy("digest").agg(F.min("doc_id").alias("winner"), F.count("*").alias("n")).withColumn(
        "shard", F.pmod(F.xxhash64("digest"), F.lit(n_shards)))


def build_index(known: DataFrame, n_shards: int) -> DataFrame:
    """One row per shard over (doc_id, digest) rows of known documents."""
    def build(group: pa.Table) -> pa.Table:
        words = _words(group["digest"])
        sizes, bits = perfect_hash(words)
        at = np.argsort(slots(words, sizes, bits))
        column = lambda name: group[name].fill_null(-1).to_numpy()[at].astype("<i8").tobytes()
        row = {"shard": group["shard"][0].as_py(), "n": len(group), "sizes": sizes, "bits": np.packbits(bits).tobytes(),
               "digests": words[at].tobytes(), "winners": column("winner"), "counts": column("n")}
        return pa.Table.from_pylist([row], schema=pa.schema([
            ("shard", pa.int64()), ("n", pa.int64()), ("sizes", pa.list_(pa.int64())),
            *((name, pa.binary()) for name in ("bits", "digests", "winners", "counts"))]))

    return groups_of(known, n_shards).groupBy("shard").applyInArrow(build, INDEX)


def look_up(index: DataFrame, new: DataFrame, n_shards: int) -> DataFrame:
    """(digest, keep_id, group_size) of every distinct digest among known and new documents.

    A known document stays before any new one; of new documents without a
    known copy, the one with the smallest doc_id stays.
    """
    def merge(known: pa.Table, fresh: pa.Table) -> pa.Table:
        ids, counts = fresh["winner"].to_pylist(), fresh["n"].to_numpy()
        digests, out = fresh["digest"].to_pylist(), []
        if len(known):
            row = {name: known[name][0].as_py() for name in known.column_names}
            held = np.frombuffer(row["digests"], np.uint64).reshape(-1, DIGEST // 8)
            sizes, winners = np.frombuffer(row["counts"], "<i8").copy(), np.frombuffer(row["winners"], "<i8").tolist()
            words = _words(fresh["digest"])
            slot = slots(words, row["sizes"], np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["sizes"])).astype(bool))
            found = (slot >= 0) & (held[slot] == words).all(axis=1)
            sizes[slot[found]] += counts[found]
            rest = np.flatnonzero(~found).tolist()
            raw = held.tobytes()
            out = [raw[k:k + DIGEST] for k in range(0, len(raw), DIGEST)]
            digests, ids = out + [digests[k] for k in rest], winners + [ids[k] for k in rest]
            counts = np.concatenate([sizes, counts[rest]])
        return pa.table({"digest": pa.array(digests, pa.binary()), "keep_id": pa.array(ids, pa.int64()),
                         "group_size": pa.array(counts, pa.int64())})

    return index.groupBy("shard").cogroup(groups_of(new, n_shards).groupBy("shard")).applyInArrow(
        merge, "digest binary, keep_id long, group_size long")


def copy_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, keep_id, group_size) of every row.

    The lower half of the doc_id range counts as the documents already known,
    the upper half as new arrivals. Repeated rows count one by one. Rows
    without a doc_id belong to their text's group but stay for it only if no
    row has a doc_id; ``keep_id`` is NULL then.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "digests")
    docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("digest")).write.parquet(path)
    rows = spark.read.parquet(path)
    size = rows.agg(F.count("*"), (F.min("doc_id") / 2 + F.max("doc_id") / 2).cast("long")).first()
    n_shards = 1 + size[0] // SHARD_DIGESTS
    known = F.coalesce(F.col("doc_id") <= F.lit(size[1]), F.lit(False))
    groups = look_up(build_index(rows.filter(known), n_shards), rows.filter(~known), n_shards)
    return rows.join(groups, "digest").select("doc_id", "digest", "keep_id", "group_size")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies: one row per distinct text, with all its columns.

    The row with the smallest doc_id stays, once if it is repeated.
    """
    key = lambda digest: F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(digest)).alias("key")
    marked = docs.select(F.struct("*").alias("row"), key(text_digest(F.col("text"))))
    kept = copy_groups(docs).filter("doc_id <=> keep_id").select(key(F.col("digest")))
    return marked.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
