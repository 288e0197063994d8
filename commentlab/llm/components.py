"""Connected components of a link table, found by Spark alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.session import scratch_path


def _towards_smallest(links: DataFrame, path: str) -> DataFrame:
    """One round: every node's neighbours are linked to the smallest node next to it instead."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    moved = both.join(least, "a").select("b", "least").union(least.select(F.col("a").alias("b"), "least"))
    moved.filter("b > least").select(F.col("least").alias("a"), "b").distinct().write.parquet(path)
    return links.sparkSession.read.parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every linked node; ``component`` is the smallest node that it can reach.

    ``links`` holds pairs (a, b) of node numbers, in any order and with any
    repeats. Each round is written to the shared checkpoint folder. The rounds
    end when they change nothing: every node is then linked to its component's
    smallest node and to no other.
    """
    spark = links.sparkSession
    folder, k, before = scratch_path(spark, "components"), 0, None
    while True:
        links = _towards_smallest(links, f"{folder}/{k}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("b").alias("id"), F.col("a").alias("component")).union(
                links.select("a", "a").distinct())
        before, k = state, k + 1
