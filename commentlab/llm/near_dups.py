"""Near duplicates: documents whose sets of word shingles overlap almost fully.

1. One hash per shingle serves all positions of a document's signature: the
   hash range is cut into bins and each bin keeps its smallest hash. An empty
   bin borrows from a filled one, in a random order that is fixed per bin.
2. Documents with equal shingle sets form a class; its smallest doc_id stands
   for it from here on, so that copies are never paired with each other.
3. Signatures are cut into bands. Documents that agree in a band share a
   bucket. In a bucket, everyone is compared with a few centres only, so the
   pairs grow with the bucket and not with its square.
4. Pairs that look alike by signature are confirmed on their full shingle sets:
   first one pair per document, then whatever may still join two components.
5. A bucket whose members are still apart may hold links between two of them
   that were no centres. Its members are therefore compared on their full sets,
   in tiles of bounded size that are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.llm.components import components
from commentlab.llm.text_arrays import LOWER, Texts, blocks, mix, span_hashes, window_hashes
from commentlab.session import scratch_path

#: Two documents at a similarity of 0.8 miss each other in all bands with a chance of 3 in a million.
BANDS, ROWS = 24, 4
BINS = BANDS * ROWS
#: Centres per bucket: its smallest doc_id and the first ones in three random orders.
ORDERS = 3
#: Pairs are confirmed only if their signatures agree in this much less than the similarity asked for.
SLACK = 0.3

#: Most documents and shingles per side of a tile, on average.
TILE_ROWS, TILE_SHINGLES = 1000, 1_000_000
#: Shingles that a tile counts at once.
TILE_COLUMNS = 4096

#: For each bin, the order in which it looks for a filled bin.
LOOK = np.stack([np.random.default_rng(k).permutation(BINS) for k in range(BINS)])


def shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Letters A-Z count as lower case. A text with fewer than ``width`` words has
    one shingle, its whole sequence; one without words has none.
    """
    lowered = Texts(LOWER[texts.data], texts.bounds)
    starts, ends = lowered.words()
    words, of = span_hashes(lowered.data, starts, ends), lowered.text_of(starts)
    windows = window_hashes(words, width)
    inside = of[:len(windows)] == of[width - 1:] if len(windows) else np.zeros(0, dtype=bool)
    windows, at = windows[inside], of[:len(windows)][inside]
    bounds = np.searchsorted(at, np.arange(len(texts) + 1)).tolist()
    firsts = np.searchsorted(of, np.arange(len(texts) + 1)).tolist()
    out = []
    for k in range(len(texts)):
        a, b = firsts[k], firsts[k + 1]
        out.append(window_hashes(words[a:b], b - a) if 0 < b - a < width else np.unique(windows[bounds[k]:bounds[k + 1]]))
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BINS hashes for each non-empty set."""
    sizes = np.array([len(s) for s in sets])
    hashes, of = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    cell = of * BINS + ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))  # hashes are sorted, so a bin's smallest comes first
    table, filled = np.zeros(len(sets) * BINS, dtype=np.uint64), np.zeros(len(sets) * BINS, dtype=bool)
    table[cell[first]], filled[cell[first]] = hashes[first], True
    table, filled = table.reshape(-1, BINS), filled.reshape(-1, BINS)
    out = table.copy()
    for k in range(BINS):
        empty = np.flatnonzero(~filled[:, k])
        out[empty, k] = table[empty, LOOK[k][filled[empty][:, LOOK[k]].argmax(axis=1)]]
    return mix(out)


SIGNED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                    ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])


def signed(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands, sketch) of every row; the last three are NULL for an empty set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column(1)):
                sets = shingle_sets(texts, width)
                full = [s for s in sets if len(s)]
                table = signatures(full) if full else np.zeros((0, BINS), dtype=np.uint64)
                bands = np.zeros((len(full), BANDS), dtype=np.uint64)
                for k in range(ROWS):
                    bands = mix(bands + table[:, k::ROWS])
                bands = (bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64).tolist()
                sketch = (table & np.uint64(255)).astype(np.uint8)
                keys = iter([(blake2b(s.tobytes(), digest_size=16).digest(), b, x.tobytes())
                             for s, b, x in zip(full, bands, sketch)])
                key, band, short = zip(*[next(keys) if len(s) else (None, None, None) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(key, pa.binary()), pa.array(band, pa.list_(pa.int64())), pa.array(short, pa.binary())],
                    schema=SIGNED)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary")


def buckets_of(classes: DataFrame) -> DataFrame:
    """(bucket, id, centres, crowded) of all documents that share a bucket; stored.

    ``crowded`` marks buckets in which some pairs hold no centre.
    """
    spark = classes.sparkSession
    path = scratch_path(spark, "buckets")
    chosen = [F.min("id"), *(F.min_by("id", F.xxhash64("id", F.lit(k))) for k in range(ORDERS))]
    buckets = classes.select("id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.array_distinct(F.array(*chosen)).alias("centres"))
    shared = shared.filter("n > 1").select("bucket", "centres", (F.size("centres") < F.col("n") - 1).alias("crowded"))
    buckets.join(shared, "bucket").write.parquet(path)
    return spark.read.parquet(path)


def candidates(buckets: DataFrame, classes: DataFrame, least_alike: float) -> DataFrame:
    """Pairs (a, b), a < b, of documents that share a bucket with a centre and look alike by signature."""
    stars = buckets.select("id", F.explode("centres").alias("centre")).filter("id != centre")
    pairs = stars.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()

    @F.pandas_udf("double")
    def agreement(x, y):
        rows = lambda s: np.frombuffer(b"".join(s), dtype=np.uint8).reshape(-1, BINS)
        return pa.array((rows(x) == rows(y)).mean(axis=1)).to_pandas()

    sketches = classes.select("id", "sketch")
    return pairs.join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b").filter(
        agreement("x", "y") >= least_alike).select("a", "b")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` hundredths of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    of = lambda name, column: sets.select(F.col("id").alias(name), F.col("shingles").alias(column))
    with_sets = pairs.join(of("a", "x"), "a").join(of("b", "y"), "b").select("a", "b", "x", "y")
    return with_sets.mapInArrow(run, "a long, b long")


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = count > 1
    column, row = (np.cumsum(several) - 1)[column[several[column]]], row[several[column]]
    order = np.argsort(column, kind="stable")
    column, row, both = column[order], row[order], np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(several.sum()), TILE_COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + TILE_COLUMNS]))
        held = np.zeros((len(sets), TILE_COLUMNS), dtype=np.float32)
        held[row[part], column[part] - first] = 1
        both += held @ held.T
    return both.astype(np.int64)


def links_without_centre(crowded: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within crowded buckets between components that are still apart.

    One link per tile and pair of components is enough to join them.
    """
    def compare(tile: pa.Table) -> pa.Table:
        ids, component, side = (tile[name].to_numpy() for name in ("id", "component", "side"))
        none = pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        if (component == component[0]).all():
            return none
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in tile["shingles"]]
        both, size = common_shingles(sets), np.array([len(s) for s in sets])
        linked = 100 * both >= percent * (size[:, None] + size - both)
        linked &= component[:, None] < component
        if side.min() < side.max():
            linked &= side[:, None] != side
        x, y = np.nonzero(linked)
        if not len(x):
            return none
        _, first = np.unique(np.column_stack([component[x], component[y]]), axis=0, return_index=True)
        return pa.table({"a": ids[x[first]], "b": ids[y[first]]})

    rows = crowded.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id")).join(
        sets.select("id", "size"), "id")
    parts = F.greatest(F.ceil(F.count("*") / TILE_ROWS), F.ceil(F.sum("size") / TILE_SHINGLES))
    apart = rows.groupBy("bucket").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), parts.alias("parts")).filter("least < most")
    sides = rows.join(apart, "bucket").withColumn("side", F.pmod(F.xxhash64("id"), F.col("parts"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiles = sides.select("bucket", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "id",
                         "component", "side").join(sets.select("id", "shingles"), "id")
    return tiles.groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")


def near_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row.

    Documents are linked when their sets of ``width``-word shingles share at
    least ``percent`` hundredths of their union; ``component_id`` is the
    smallest doc_id that can be reached over links. A document without words
    is linked with nothing, and so is a row without a doc_id (its component_id
    is NULL). Rows with equal doc_ids and texts share their result.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "near-dups")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = stored(signed(docs, width), "signed")
    linked = rows.filter("doc_id IS NOT NULL AND set_key IS NOT NULL")
    classes = stored(linked.groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "classes")
    buckets = buckets_of(classes)
    # A document is in many buckets with the same neighbours; those with one smallest member are taken together.
    crowded = stored(buckets.filter("crowded").select(F.col("centres")[0].alias("bucket"), "id").distinct(), "crowded")
    pairs = stored(candidates(buckets, classes, percent / 100 - SLACK), "pairs")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column(1)):
                sets = shingle_sets(texts, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], names=["id", "size", "shingles"])

    paired = pairs.select("a").union(pairs.select("b")).union(crowded.select("id")).distinct().toDF("doc_id")
    # The list of paired documents grows with the corpus, so it is never broadcast.
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(
        paired.hint("merge"), "doc_id", "left_semi")
    sets = stored(texts.mapInArrow(shingles, "id long, size long, shingles binary").dropDuplicates(["id"]), "sets")

    nearest = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = stored(confirmed(nearest, sets, percent), "first-links")
    labels = components(links)
    of = lambda c: labels.toDF(c, f"of_{c}")
    apart = F.coalesce("of_a", "a") != F.coalesce("of_b", "b")
    rest = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left").filter(apart).select("a", "b")
    more = stored(confirmed(rest.join(nearest, ["a", "b"], "left_anti"), sets, percent), "more-links")
    labels = components(links.union(more))
    missed = stored(links_without_centre(crowded, labels, sets, percent), "missed-links")
    labels = components(labels.select(F.col("component").alias("a"), F.col("id").alias("b")).union(missed))

    of_class = classes.join(labels, "id", "left").select("set_key", F.coalesce("component", "id").alias("_component"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id"))
    return rows.select("doc_id", "n_shingles", "set_key").join(of_class, "set_key", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest doc_id.

    It stays once if its row is repeated. Rows without a doc_id all stay.
    """
    kept = near_groups(docs, width, percent).filter("doc_id = component_id").select("doc_id").distinct()
    named = docs.filter("doc_id IS NOT NULL").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).union(docs.filter("doc_id IS NULL"))
