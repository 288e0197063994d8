"""Quality rules: repetition within a text, and how well a language model of the corpus predicts it.

The model predicts each byte from the five before it, one model per language,
with modified Kneser-Ney smoothing. It learns from texts that pass the
repetition rules and whose mix of bytes is usual for their language, so that
junk does not teach the model to expect junk. No n-gram of the corpus is left
out, so the model grows with the corpus.

Each block of text stores its different n-grams once, in sorted arrays. Those
that share a language and the two bytes before the last meet in one part of the
model, which holds all that their probabilities need. The same arrays then look
up their bits part by part, and the bits go back to their blocks. Nothing of
the model passes through the driver, and a task holds one part at a time.

Documents far outside the usual spread of their language are rejected: text
that repeats itself is predicted too well, noise too badly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.llm.text_arrays import SPACE, Texts, blocks, mix, span_hashes, window_hashes
from commentlab.session import scratch_path

ORDER = 6
#: A key holds the number of the language above the bytes of an n-gram.
LANGUAGE_SHIFT = 8 * ORDER
#: Languages with a model of their own; any further ones, the rarest, share number 0.
MOST_LANGUAGES = (1 << 15) - 1
#: How far a text may lie from its language's median, to be kept and, for its mix of bytes, to be learned from: so many
#: times the distance from median to quartile, or such a share of the median below and above it if that is more. Short
#: texts made of common lines lie far below the others, and are fine.
KEPT, LEARNED = (12, 0.45, 0.2), (3, 0.015, 0.015)
#: Bytes of text whose n-grams are sorted at once, and in a block, whose n-grams are stored and looked up together.
SLICE_BYTES, BLOCK_BYTES = 1 << 21, 1 << 24
#: Parts of the model for up to so many bytes of text.
LEAST_PARTS, PART_BYTES = 64, 1 << 30
#: Numbers that tell texts apart when an n-gram's only text is looked for; copies share one. Two texts that share one by
#: chance count as one, for the few n-grams that only they have.
MOST_OWNERS = 254
LEAST_WORDS, WINDOW, MOST_REPEATED = 20, 8, 0.3

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
PIECE_TYPES = (pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 4)

SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[list(b"#*$%&|<>")] = True


def language_numbers(docs: DataFrame) -> dict:
    """A number for each language, the most frequent first; NULL is a language of its own."""
    found = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()
    return {r["lang"]: k for k, r in enumerate(found, 1)}


def numbered(column: pa.Array, numbers: dict) -> np.ndarray:
    return np.array([numbers.get(x, 0) for x in column.to_pylist()], dtype=np.int64)


def ngrams(texts: Texts, languages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(keys, texts) of every ``ORDER`` bytes in a row within a text."""
    data = texts.data.astype(np.int64)
    n = max(0, len(data) - ORDER + 1)
    keys = np.zeros(n, dtype=np.int64)
    for k in range(ORDER):
        keys = keys << 8 | data[k:k + n]
    of = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
    inside = of[:n] == of[len(of) - n:]
    return (keys | languages[of[:n]] << LANGUAGE_SHIFT)[inside], of[:n][inside]


def count_bytes(docs: DataFrame, numbers: dict) -> np.ndarray:
    """How often each language has each byte."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(numbers) + 1, 256), dtype=np.int64)
        for batch in batches:
            languages = numbered(batch.column(0), numbers)
            for first, texts in blocks(batch.column(1), 1 << 21):
                kinds, at = np.unique(languages[first:first + len(texts)], return_inverse=True)
                cells = np.repeat(at * 256, np.diff(texts.bounds)) + texts.data
                total[kinds] += np.bincount(cells, minlength=256 * len(kinds)).reshape(-1, 256)
        language, byte = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(byte), pa.array(total[language, byte])],
                                         names=["language", "byte", "n"])

    found = docs.select("lang", "text").mapInArrow(run, "language long, byte long, n long").groupBy(
        "language", "byte").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(numbers) + 1, 256), dtype=np.int64)
    counts[found["language"].to_numpy(), found["byte"].to_numpy()] = found["n"].to_numpy()
    return counts


def usual(rows: DataFrame, column: str, spreads: float, below: float, above: float) -> DataFrame:
    """(language, low, high): the band around each language's median that its quartiles suggest."""
    quartiles = rows.groupBy("language").agg(F.percentile_approx(column, [0.25, 0.5, 0.75], 10_000).alias("q"))
    low, median, high = (F.col("q")[k] for k in range(3))
    reach = lambda distance, share: F.greatest(spreads * distance, share * median)
    return quartiles.select("language", (median - reach(median - low, below)).alias("low"),
                            (median + reach(high - median, above)).alias("high"))


@dataclass
class ByteMix:
    """How usual a text's bytes are for its language, whatever their order."""

    bits: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def mean_bits(self, texts: Texts, languages: np.ndarray) -> np.ndarray:
        """Mean bits per byte of each text; NaN for an empty one."""
        length = np.diff(texts.bounds)
        of = np.repeat(np.arange(len(texts)), length)
        total = np.bincount(of, weights=self.bits[languages[of], texts.data], minlength=len(texts))
        return np.where(length > 0, total / np.maximum(length, 1), np.nan)

    def is_usual(self, texts: Texts, languages: np.ndarray) -> np.ndarray:
        bits = self.mean_bits(texts, languages)
        return (bits >= self.low[languages]) & (bits <= self.high[languages])


def byte_mix(docs: DataFrame, numbers: dict, frequency: np.ndarray) -> ByteMix:
    bits = -np.log2(frequency)
    found = ByteMix(bits, np.full(len(bits), -np.inf), np.full(len(bits), np.inf))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = numbered(batch.column(0), numbers)
            for first, texts in blocks(batch.column(1), 1 << 21):
                own = languages[first:first + len(texts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), pa.array(found.mean_bits(texts, own), from_pandas=True)], names=["language", "bits"])

    measured = docs.select("lang", "text").mapInArrow(run, "language long, bits double").filter("bits IS NOT NULL")
    for r in usual(measured, "bits", *LEARNED).collect():
        found.low[r["language"]], found.high[r["language"]] = r["low"], r["high"]
    return found


def repetition(texts: Texts) -> list[np.ndarray]:
    """Per text: words, characters in words, symbols, repeated lines, words in repeated windows."""
    n, data = len(texts), texts.data
    starts, ends = texts.words()
    of, of_byte = texts.text_of(starts), np.repeat(np.arange(n), np.diff(texts.bounds))
    per_text = lambda where, mask: np.bincount(where[mask], minlength=n)
    keyed = lambda hashes, where: np.unique(mix(hashes + where.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                                            return_index=True, return_inverse=True, return_counts=True)
    a, b = texts.spans(data != 10)
    word_line = np.unique(np.searchsorted(a, starts, side="right") - 1)
    a, b = a[word_line], b[word_line]
    line_of = texts.text_of(a)
    _, first, _, _ = keyed(span_hashes(data, a, b), line_of)
    repeated_line = np.ones(len(a), dtype=bool)
    repeated_line[first] = False
    windows = window_hashes(span_hashes(data, starts, ends), WINDOW)
    inside = np.flatnonzero(of[:len(windows)] == of[len(of) - len(windows):])
    _, _, kind, count = keyed(windows[inside], of[inside])
    again = inside[count[kind] > 1]
    cover = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW, -1)
    return [np.bincount(of, minlength=n), per_text(of_byte, ~SPACE[data] & (data & 0xC0 != 0x80)),
            per_text(of_byte, SYMBOL[data]), per_text(line_of, repeated_line), per_text(of, np.cumsum(cover[:-1]) > 0)]


def fails(n_words, n_repeat_words):
    """Whether texts fail the base rules; takes columns or arrays."""
    return (n_words < LEAST_WORDS) | (n_repeat_words * 100 > n_words * int(100 * MOST_REPEATED))


def merged(keys: np.ndarray, n: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted different keys, the sum of n of each, and its owner: the only text it was learned from, or 0."""
    order = np.argsort(keys)
    keys, n, owners = keys[order], n[order], owners[order]
    first = np.flatnonzero(np.concatenate([keys[:1] == keys[:1], keys[1:] != keys[:-1]]))
    if not len(first):
        return keys, n, owners
    low = np.minimum.reduceat(np.where(n > 0, owners, MOST_OWNERS + 1), first)
    high = np.maximum.reduceat(np.where(n > 0, owners, 0), first)
    return keys[first], np.add.reduceat(n, first), np.where(low == high, low, 0)


def discounts(n: np.ndarray, group: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off each count n, estimated per group from how many counts are 1, 2, 3 and 4."""
    few = np.array([np.bincount(group[n == k], minlength=group.max(initial=-1) + 1) for k in range(1, 5)], dtype=float)
    with np.errstate(divide="ignore", invalid="ignore"):
        y = few[0] / (few[0] + 2 * few[1])
        found = np.array([k - (k + 1) * y * few[k] / few[k - 1] for k in (1, 2, 3)])
    # Without any discount, unseen n-grams would be impossible; half the count stands in where there is no estimate above 0.
    found = np.where(found > 0, found, np.array([[0.5], [1.0], [1.5]]))
    return np.where(n > 0, found[np.clip(n, 1, 3) - 1, group], 0.0)


def probabilities(keys: np.ndarray, n: np.ndarray, owners: np.ndarray, frequency: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The smoothed probability of the last byte of each n-gram after the bytes before it.

    Takes merged n-grams, all of those that share a language and the two bytes
    before the last. Shorter n-grams count the different bytes seen before
    them; after fewer than two bytes, the frequency of a byte in its language
    decides. An n-gram learned from one text alone would only predict that text
    itself, so its whole count goes to the shorter n-grams.
    """
    language = keys >> LANGUAGE_SHIFT
    if order < 3:
        return frequency[language, keys & 255]
    suffix = language << LANGUAGE_SHIFT | keys & ((1 << 8 * (order - 1)) - 1)
    shorter = merged(suffix, (n > 0).astype(np.int64), owners)
    lower = probabilities(*shorter, frequency, order - 1)[np.searchsorted(shorter[0], suffix)]
    _, group = np.unique(language << 16 | keys >> 8 & 0xFFFF, return_inverse=True)
    cut = np.where(owners > 0, n, discounts(np.where(owners > 0, 0, n), group))
    _, context = np.unique(keys >> 8, return_inverse=True)
    total, left = np.bincount(context, weights=n)[context], np.bincount(context, weights=cut)[context]
    seen = np.maximum(total, 1)
    return np.where(total > 0, (n - cut) / seen + left / seen * lower, lower)


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes; those of equal weight stand together, as neighbours mostly share the higher ones."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T), "zstd", asbytes=True)


def unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    flat = np.frombuffer(pa.decompress(data, n * width, "zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(flat.reshape(width, n).T).reshape(-1).view(kind)


def packed_keys(keys: np.ndarray) -> bytes:
    return packed(np.diff(keys, prepend=0))


def unpacked_keys(data: bytes, n: int) -> np.ndarray:
    return np.cumsum(unpacked(data, n, np.int64))


def part_count(size: int) -> int:
    """Parts of the model for so many bytes of text: twice as many for four times the text, so neither parts nor the
    pieces of one part become too many."""
    parts = LEAST_PARTS
    while size > PART_BYTES * (parts // LEAST_PARTS) ** 2:
        parts *= 2
    return parts


def by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """(order, bounds): keys[order] holds those of part k from bounds[k] to bounds[k + 1], in their old order."""
    pair = keys >> LANGUAGE_SHIFT << 16 | keys >> 8 & 0xFFFF
    part = (mix(pair.astype(np.uint64)) & np.uint64(parts - 1)).astype(np.int32)
    return np.argsort(part, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])


PIECES = "part int, block long, size long, keys binary, n binary, owners binary, texts binary"


def pieces(docs: DataFrame, numbers: dict, mix_of_bytes: ByteMix, parts: int) -> DataFrame:
    """Documents in blocks of some MB: a row with the block's measured texts, and one with its n-grams of each part."""
    names = [field.split()[0] for field in PIECES.split(", ")]

    def rows_of(block: int, texts: list[pa.RecordBatch], grams: list[tuple]) -> pa.RecordBatch:
        sink, options = pa.BufferOutputStream(), pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
        with pa.ipc.new_stream(sink, texts[0].schema, options=options) as stream:
            for held in texts:
                stream.write_batch(held)
        rows = [(-1, block, sum(map(len, texts)), None, None, None, sink.getvalue().to_pybytes())]
        keys, n, owners = merged(*map(np.concatenate, zip(*grams)))
        order, bounds = by_part(keys, parts)
        for part in np.flatnonzero(np.diff(bounds)):
            at = order[bounds[part]:bounds[part + 1]]
            rows.append((int(part), block, len(at), packed_keys(keys[at]), packed(n[at].astype(np.uint32)),
                         packed(owners[at].astype(np.uint8)), None))
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), PIECE_TYPES)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting, grams, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            languages = numbered(batch.column(1), numbers)
            for first, texts in blocks(batch.column(2), SLICE_BYTES):
                own = languages[first:first + len(texts)]
                measures = repetition(texts)
                learn = ~fails(measures[0], measures[-1]) & mix_of_bytes.is_usual(texts, own)
                owners = np.array([zlib.crc32(texts.raw(k)) % MOST_OWNERS + 1 for k in range(len(texts))])
                waiting.append(pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), *(pa.array(x.astype(np.int64)) for x in [own, *measures]),
                     batch.column(2).slice(first, len(texts))], names=["doc_id", "language", *MEASURES, "text"]))
                keys, of = ngrams(texts, own)
                grams.append(merged(keys, learn[of].astype(np.int64), owners[of]))
                size += len(texts.data)
                if size >= BLOCK_BYTES:
                    yield rows_of(block, waiting, grams)
                    block, waiting, grams, size = block + 1, [], [], 0
        if waiting:
            yield rows_of(block, waiting, grams)

    return docs.select("doc_id", "lang", "text").mapInArrow(run, PIECES)


def in_parts(rows: DataFrame) -> DataFrame:
    """All rows of a part in one task, one after another, by block."""
    return rows.repartition("part").sortWithinPartitions("part", "block")


def train(grams: DataFrame, frequency: np.ndarray) -> DataFrame:
    """(part, size, keys, bits): the model, one row of sorted n-grams and their bits per part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in groupby((r for batch in batches for r in batch.to_pylist()), key=itemgetter("part")):
            known, fresh, waiting = None, [], 0
            for r in rows:
                fresh.append((unpacked_keys(r["keys"], r["size"]), unpacked(r["n"], r["size"], np.uint32).astype(np.int64),
                              unpacked(r["owners"], r["size"], np.uint8).astype(np.int64)))
                waiting += r["size"]
                if waiting > max(1_000_000, len(known[0]) if known else 0):
                    known, fresh, waiting = merged(*map(np.concatenate, zip(*fresh, *([known] if known else [])))), [], 0
            if fresh:
                known = merged(*map(np.concatenate, zip(*fresh, *([known] if known else []))))
            bits = -np.log2(probabilities(*known, frequency))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([len(bits)]), pa.array([packed_keys(known[0])]),
                 pa.array([packed(bits.astype(np.float16))])], names=["part", "size", "keys", "bits"])

    return in_parts(grams.select("part", "block", "size", "keys", "n", "owners")).mapInArrow(
        run, "part int, size long, keys binary, bits binary")


def look_up(grams: DataFrame, model: DataFrame) -> DataFrame:
    """(block, part, size, bits) of every block's n-grams; a task holds one part of the model at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                keys = unpacked_keys(r["keys"], r["size"])
                if r["bits"] is not None:
                    held, bits = keys, unpacked(r["bits"], r["size"], np.float16)
                else:
                    found.append((r["block"], r["part"], r["size"], packed(bits[np.searchsorted(held, keys)])))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.binary()))],
                    names=["block", "part", "size", "bits"])

    # The model's row has no block and so comes before the blocks' rows of its part.
    both = model.select("part", F.lit(None).cast("long").alias("block"), "size", "keys", "bits").unionByName(
        grams.select("part", "block", "size", "keys", F.lit(None).cast("binary").alias("bits")))
    return in_parts(both).mapInArrow(run, "block long, part int, size long, bits binary")


def score(texts: DataFrame, bits: DataFrame, parts: int, buckets: int) -> DataFrame:
    """(doc_id, language, measures, bits_per_byte) of every row; NULL bits for a text shorter than ``ORDER`` bytes."""
    def scored(stream: bytes, found: list[dict]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in pa.ipc.open_stream(stream):
            (_, every), = blocks(batch.column("text"), max(1, batch.nbytes))
            keys, of = ngrams(every, batch.column("language").to_numpy())
            at = np.argsort(keys)
            held.append((batch.drop_columns("text"), *np.unique(keys[at], return_counts=True), of[at].astype(np.int32)))
        known = np.unique(np.concatenate([keys for _, keys, _, _ in held]))
        own = np.zeros(len(known))
        if found:
            own[by_part(known, parts)[0]] = np.concatenate(
                [unpacked(r["bits"], r["size"], np.float16) for r in sorted(found, key=itemgetter("part"))])
        for batch, keys, count, of in held:
            total = np.bincount(of, weights=np.repeat(own[np.searchsorted(known, keys)], count), minlength=len(batch))
            n = np.bincount(of, minlength=len(batch))
            mean = np.where(n > 0, total / np.maximum(n, 1), np.nan)
            yield batch.append_column("bits_per_byte", pa.array(mean, from_pandas=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                yield from scored(batch.column("texts")[k].as_py(), batch.column("found")[k].as_py() or [])

    # In as many partitions as the texts have buckets, so that the bits move once.
    found = bits.repartition(buckets, "block").groupBy("block").agg(F.collect_list(F.struct("part", "size", "bits")).alias("found"))
    # Never a broadcast: the bits grow with the corpus, and Spark can't tell their size beforehand.
    return texts.join(found.hint("merge"), "block", "left").select("texts", "found").mapInArrow(
        run, f"doc_id long, language long, {', '.join(f'{m} long' for m in MEASURES)}, bits_per_byte double")


def judged(docs: DataFrame) -> DataFrame:
    """(doc_id, measures, base_failed, bits_per_byte, kept) of every row.

    A text fails the base rules with fewer than 20 words, or with over 30 % of
    its words in eight-word windows that it repeats. The others are kept if
    their bits per byte lie within their language's band. NULL and empty
    texts have no words and fail; a NULL language is treated as one more
    language. Repeated rows are judged one by one.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string"))
    numbers = language_numbers(docs)
    counts = count_bytes(docs, numbers)
    parts, frequency = part_count(int(counts.sum())), (counts + 1.0) / (counts + 1.0).sum(axis=1, keepdims=True)

    def stored(frame: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    # In buckets, the texts stay where they are when their bits come back.
    table, buckets = f"text_blocks_{uuid4().hex}", max(parts // 2, int(counts.sum()) >> 26)
    pieces(docs, numbers, byte_mix(docs, numbers, frequency), parts).write.bucketBy(
        buckets, "block").option("path", scratch_path(spark, table)).saveAsTable(table)
    try:
        held = spark.table(table)
        grams = held.filter("part >= 0")
        bits = look_up(grams, stored(train(grams, frequency), "language-model"))
        measured = stored(score(held.filter("part < 0"), bits, parts, buckets), "measured")
    finally:
        spark.sql(f"DROP TABLE {table}")
    rows = measured.withColumn("base_failed", fails(F.col("n_words"), F.col("n_repeat_words")))
    bands = usual(rows.filter("NOT base_failed"), "bits_per_byte", *KEPT)
    within = F.col("bits_per_byte").between(F.col("low"), F.col("high"))
    # There are never more bands than a broadcast can hold.
    return rows.join(F.broadcast(bands), "language", "left").select(
        "doc_id", *MEASURES, "base_failed", "bits_per_byte", (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"))
