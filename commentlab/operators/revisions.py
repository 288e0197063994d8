"""Applying score revisions (rescore, remove, add) to the comment table as an upsert.

Revisions of one id apply in order of ``revised_at``; at equal times removals
come first, then additions, then rescores, and then the greater annotator
count and target come later. The end state of an id depends only on its last
add/remove and on the last rescore, so both are found with one aggregation
per id (max over structs led by the ordering key) instead of replaying the
sequence. Exact copies of a revision change nothing and need no removal.

A merged table remembers when each comment was last revised, removed ones
included. Later merges skip what is not newer than that, so a revision that
arrives late never undoes a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.functions.hashing import row_fingerprint

SCORE_COLUMNS = ["target", "severe_toxicity", "obscene", "identity_attack", "insult", "threat"]
STATE_COLUMNS = ["comment_text", *SCORE_COLUMNS, "toxicity_annotator_count"]
ACTION_ORDER = {"remove": 0, "add": 1, "rescore": 2}


def current_rows(comment_rows: DataFrame) -> DataFrame:
    """One row per non-negative id: its row with the greatest annotator count.

    Exact copies count once; an id whose top rows still differ is left out.
    Row equality is tested through a 64-bit fingerprint of all columns.
    ``last_revised_at`` and ``removed`` are those of an earlier merge, or unset.
    """
    unset = {"last_revised_at": F.lit(None).cast("timestamp"), "removed": F.lit(False)}
    rows = comment_rows.withColumns({c: v for c, v in unset.items() if c not in comment_rows.columns}).filter("id >= 0")
    carried = [*STATE_COLUMNS, *unset]
    fp = row_fingerprint(rows.columns)
    tac = F.col("toxicity_annotator_count")
    per_id = rows.groupBy("id").agg(
        F.max(F.struct(tac.alias("c"), fp.alias("f"), *[F.col(c) for c in carried])).alias("top"),
        F.min(F.struct((-tac).alias("c"), fp.alias("f"))).alias("low"))
    return (per_id.filter(F.col("top.f") == F.col("low.f"))
            .select("id", *[F.col(f"top.{c}").alias(c) for c in carried]))


def normalized_revisions(revisions: DataFrame) -> DataFrame:
    """Revisions with a trimmed, lower-cased action; unknown actions dropped."""
    action = F.lower(F.trim(F.col("action")))
    return (revisions.withColumn("action", action)
            .filter(F.col("action").isin(*ACTION_ORDER)))


def last_revisions(revisions: DataFrame) -> DataFrame:
    """Per id: the last add-or-remove and the last rescore, with their payloads."""
    revs = normalized_revisions(revisions)
    rank = (F.when(F.col("action") == "remove", F.lit(0))
            .when(F.col("action") == "add", F.lit(1)).otherwise(F.lit(2)))
    key = [F.col("revised_at").alias("t"), rank.alias("a"),
           F.coalesce(F.col("toxicity_annotator_count"), F.lit(-1)).alias("c"),
           F.coalesce(F.col("target"), F.lit(float("-inf"))).alias("g")]
    payload = [F.col("action").alias("action"), *[F.col(c) for c in STATE_COLUMNS]]
    entry = F.struct(*key, *payload)
    is_structural = F.col("action").isin("add", "remove")
    return revs.groupBy("id").agg(
        F.max(F.when(is_structural, entry)).alias("s"),
        F.max(F.when(~is_structural, entry)).alias("r"))


def apply_revisions(current: DataFrame, revisions: DataFrame) -> DataFrame:
    """The state of every comment after all revisions, removed ones included.

    ``current`` comes from ``current_rows``. Revisions that are not newer than a
    comment's ``last_revised_at`` are skipped.
    """
    both = current.join(last_revisions(revisions), "id", "full_outer")
    since = F.col("last_revised_at")
    newer = lambda entry: F.when(since.isNull() | (F.col(entry)["t"] > since), F.col(entry))
    both = both.withColumns({"s": newer("s"), "r": newer("r")})
    s, r = F.col("s"), F.col("r")
    # A comment exists at the end when it was last added, or was there and neither added nor removed.
    exists = F.when(s.isNotNull(), s["action"] == "add").otherwise(F.coalesce(~F.col("removed"), F.lit(False)))
    rescored = exists & r.isNotNull() & (s.isNull() | (r > s))
    value = {c: F.when(s.isNotNull(), s[c]).otherwise(F.col(c)) for c in STATE_COLUMNS}
    value |= {c: F.when(rescored, r[c]).otherwise(value[c]) for c in STATE_COLUMNS if c != "comment_text"}
    return both.select("id", *[v.alias(c) for c, v in value.items()],
                       F.when(rescored, r["t"]).otherwise(F.coalesce(s["t"], since)).alias("last_revised_at"),
                       (~exists).alias("removed"))


def present(merged: DataFrame) -> DataFrame:
    """The comments of a merged table that have not been removed."""
    return merged.filter("NOT removed").drop("removed")


def merge_revisions(comment_rows: DataFrame, revisions: DataFrame) -> DataFrame:
    """Current rows of the comment table with the revisions applied."""
    return present(apply_revisions(current_rows(comment_rows), revisions))


def merge_in_place(spark, table_root: str, revisions: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Apply revisions to the current version of the table at ``table_root`` and publish
    the result as its next version; ``initial`` seeds a table with no version yet.

    Merging is idempotent, so rerunning with the same revisions publishes an
    identical version. The stored table keeps removed comments, marked
    ``removed``; the returned rows leave them out.
    """
    from commentlab.sources import versioned
    base = versioned.read_current(spark, table_root)
    if base is None:
        if initial is None:
            raise FileNotFoundError(f"no table version under {table_root} and no initial rows given")
        base = initial
    merged = apply_revisions(current_rows(base), revisions)
    return present(spark.read.parquet(versioned.publish(merged, table_root)))
