"""Removal of lines that several documents share, with DataFrame functions only.

Lines are compared by a 128-bit hash of their stripped, lower-cased form. The
hashes are dealt out by range and sorted by document and position, so that one
pass over each partition sees a line's first document first and marks the later
ones. A very common line would fill one partition; its documents are therefore
spread over blocks, each block finds its own first document, and a second pass
compares those few. What comes out is a bitmap of kept lines per document; the
texts themselves take no part in this.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlab.session import scratch_path

WHITE = " \t\n\x0b\f\r"
#: Lines per word of a bitmap.
WORD = 64


def line_hashes(docs: DataFrame, least_chars: int) -> DataFrame:
    """(doc_id, position, h1, h2) of every line whose stripped form has ``least_chars`` code points."""
    lines = docs.filter("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    key = F.translate(F.btrim("line", F.lit(WHITE)), ascii_uppercase, ascii_lowercase)
    lines = lines.select("doc_id", "position", key.alias("key")).filter(F.length("key") >= least_chars)
    return lines.select("doc_id", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def keep_bitmaps(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """(doc_id, keep) of the documents that lose lines.

    ``keep`` maps a word's number to 64 bits, one per line and 1 for a kept
    one; all lines of absent words are kept. A line that at least two doc_ids
    hold stays in the smallest one only, there with all its repeats. Shorter
    lines and those of rows without a doc_id neither go nor make others go.
    Rows with equal doc_ids count as one document.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "line-hashes")
    line_hashes(docs, least_chars).write.parquet(path)
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = spark.read.parquet(path).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))

    def with_first(rows: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy("doc_id", "position")
        return rows.withColumn("first_doc", F.first("doc_id").over(order.rowsBetween(Window.unboundedPreceding, 0)))

    later = F.col("doc_id") != F.col("first_doc")
    by_block = with_first(lines.repartitionByRange("h1", "h2", "block"), "h1", "h2", "block")
    overall = with_first(by_block.filter(~later), "h1", "h2")
    dropped = by_block.filter(later).select("doc_id", "position").union(
        overall.filter(later).select("doc_id", "position"))
    words = dropped.groupBy("doc_id", F.expr(f"CAST(position DIV {WORD} AS INT)").alias("word")).agg(
        F.expr(f"~bit_or(shiftleft(1L, position % {WORD}))").alias("bits"))
    return words.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def kept_text(text: Column, keep: Column) -> Column:
    """The text without the lines that a bitmap drops; without a bitmap, the text as it is."""
    def kept(_: Column, at: Column) -> Column:
        bits = F.coalesce(F.try_element_at(keep, F.floor(at / WORD).cast("int")), F.lit(-1).cast("long"))
        return F.call_function("getbit", bits, (at % WORD).cast("int")) == 1

    return F.when(keep.isNull(), text).otherwise(F.array_join(F.filter(F.split(text, "\n"), kept), "\n"))


def without_shared_lines(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) of every row, its text without the lines held by earlier documents.

    A NULL text counts as one empty line. ``n_lines`` counts the lines before any went.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bits = F.aggregate(F.map_values("keep"), F.lit(0).cast("long"), lambda n, word: n + WORD - F.bit_count(word))
    return docs.join(keep_bitmaps(docs, least_chars), "doc_id", "left").select(
        "doc_id", kept_text(F.col("text"), F.col("keep")).alias("text"),
        (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(bits, F.lit(0)).cast("long").alias("n_dropped"))
