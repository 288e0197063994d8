"""From raw documents to packed training sequences.

Low-quality and toxic documents go, then exact and near copies, and what is
left is packed. Every stage is written to the shared checkpoint folder before
the next one reads it, so that a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.llm import corpus, exact_dups, near_dups, packing, quality, toxicity, training
from commentlab.llm.tokens import tokenizer_file
from commentlab.session import scratch_path
from commentlab.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from three quarters of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~training.in_fold(4, 2))
    return docs.filter(quality.score(quality.fit(docs, labels), F.col("text")) >= corpus.GOOD_QUALITY)


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier lets pass; it learns from four fifths of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~training.in_fold(5, 0))
    return docs.filter(toxicity.score(toxicity.fit(docs, labels), F.col("text")) < corpus.TOXIC)


def no_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document per distinct text."""
    return exact_dups.drop_copies(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingles at a similarity of 0.8."""
    return near_dups.drop_near_copies(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's token ids in sequences of 1024."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 2, corpus.SEQUENCE_LENGTH)
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(slim, corpus.SEQUENCE_LENGTH, ["doc_id", "piece"])


STAGES = [("quality classifier", good_quality), ("toxicity", not_toxic), ("exact dedup", no_copies),
          ("near dedup", no_near_copies), ("packing", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = corpus.documents(spark, data_dir), scratch_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
