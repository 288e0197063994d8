"""Labels that raters agree on, weighed by how reliable each rater turns out to be.

A comment's probability of being toxic and the raters' hit rates depend on each
other, so they are estimated in turns until the probabilities settle. Each turn
is two aggregations over the votes, one per rater and one per comment, and is
written to the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.session import scratch_path


def rater_rates(votes: DataFrame, q: DataFrame) -> DataFrame:
    """(worker_id, hit, clear): how often a rater calls toxic comments toxic, and clean ones clean."""
    toxic, p = F.col("toxic"), F.col("q")
    return votes.join(q, "comment_id").groupBy("worker_id").agg(
        ((1 + F.sum(p * toxic)) / (2 + F.sum(p))).alias("hit"),
        ((1 + F.sum((1 - p) * (1 - toxic))) / (2 + F.sum(1 - p))).alias("clear"))


def consensus(votes: DataFrame, tolerance: float = 1e-6) -> tuple[DataFrame, DataFrame]:
    """(comments, raters) from one vote of 0 or 1 per (comment_id, worker_id).

    ``comments`` holds comment_id, n_votes and q, the probability of being
    toxic; ``raters`` holds each rater's final hit and clear rates. Starts from
    the mean votes and ends once no q changes by more than ``tolerance``.
    """
    spark = votes.sparkSession
    folder = scratch_path(spark, "consensus")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    votes = stored(votes.filter(F.col("toxic").isin(0, 1)).select("comment_id", "worker_id", "toxic"), "votes")
    state = stored(votes.groupBy("comment_id").agg(F.count("*").alias("n_votes"), F.avg("toxic").alias("q")), "start")
    turn = 0
    while True:
        base = state.agg(F.avg("q")).first()[0]
        raters = stored(rater_rates(votes, state.select("comment_id", "q")), f"raters-{turn}")
        if base is None or base in (0.0, 1.0):  # no votes, or all alike: nothing left to weigh
            return state.select("comment_id", "n_votes", "q"), raters
        # Logarithms keep long products of small rates from vanishing.
        odds = F.when(F.col("toxic") == 1, F.log(F.col("hit") / (1 - F.col("clear")))).otherwise(
            F.log((1 - F.col("hit")) / F.col("clear")))
        evidence = votes.join(raters, "worker_id").groupBy("comment_id").agg(F.sum(odds).alias("evidence"))
        q = 1 / (1 + F.exp(-F.col("evidence")) * F.lit((1 - base) / base))
        state = stored(state.select("comment_id", "n_votes", F.col("q").alias("before")).join(evidence, "comment_id").select(
            "comment_id", "n_votes", "before", q.alias("q")), f"comments-{turn}")
        if state.agg(F.max(F.abs(F.col("q") - F.col("before")))).first()[0] <= tolerance:
            return state.select("comment_id", "n_votes", "q"), raters
        turn += 1
