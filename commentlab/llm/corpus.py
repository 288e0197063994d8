"""Ready-made jobs: each applies one operator to a whole table of the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.llm import (alignment, exact_dups, grammar_tokens, hilbert_shards, lexical_search, line_dups, near_dups,
                            packing, perplexity, quality, toxicity, training, trie_bpe, warc)
from commentlab.llm.tokens import tokenizer_file
from commentlab.session import scratch_path
from commentlab.sources.tables import read_table

SEQUENCE_LENGTH = 1024
#: Scores from which a document counts as good, and as toxic.
GOOD_QUALITY, TOXIC = 0.7, 0.5


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), 2, SEQUENCE_LENGTH)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests, SEQUENCE_LENGTH, ["doc_id", "piece"])


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed shards, read them back and sum them up."""
    path = scratch_path(spark, "token-shards")
    grammar_tokens.write_shards(documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"), 1)
    return grammar_tokens.read_shards(spark.read.parquet(path)).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    both = trie_bpe.encode_and_decode(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def lines_held_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that earlier documents hold; line counts and a digest of what is left."""
    return line_dups.without_shared_lines(documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which copy of its text stays and how many there are."""
    return exact_dups.copy_groups(documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of near copies (four-word shingles, similarity 0.8) that it belongs to."""
    return near_dups.near_groups(documents(spark, data_dir), width=4, percent=80).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and list their records."""
    folder = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; a quarter of the labels is held out."""
    docs, held_out = documents(spark, data_dir), training.in_fold(4, 2)
    model = quality.fit(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _decided(docs.select("doc_id", held_out.alias("held_out"), quality.score(model, F.col("text")).alias("score")),
                    GOOD_QUALITY)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the labels is held out."""
    docs, held_out = documents(spark, data_dir), training.in_fold(5, 0)
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _decided(docs.select("doc_id", held_out.alias("held_out"), toxicity.score(model, F.col("text")).alias("score")),
                    TOXIC)


def _decided(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by repetition and by a language model of the whole table."""
    return perplexity.judged(documents(spark, data_dir))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 16 shards ordered by language, source and length, and list what the files hold."""
    docs, folder = documents(spark, data_dir), scratch_path(spark, "shards")
    hilbert_shards.write_shards(docs, folder, ["lang", "source", "n_chars"])
    text = F.coalesce("text", F.lit(""))
    return hilbert_shards.read_shards(docs, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by its terms."""
    return lexical_search.ranked(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), 50)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece model cover each document together."""
    return alignment.aligned(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
