"""Reply threads: root and depth of every comment by following parent links.

Pointer doubling: every node keeps a pointer to an ancestor and the distance to
it; a root points at itself. Each round looks up the pointers' own pointers,
doubling the distance covered, so a chain of length L is done in about log2(L)
rounds instead of L. Nodes that have reached a root leave the working set. As
long as any node can still reach one, some node does so in each round; so a
round without such a node ends the loop, and what is left (cycles, or chains
into a cycle) gets NULL.

Each round is one join on the pointer, whose busy ancestors Spark can split, and
one checkpoint to the shared folder, so that a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.session import checkpoint_dir


def thread_nodes(comment_rows: DataFrame) -> DataFrame:
    """Distinct non-negative ids with their parent (smallest non-NULL parent_id)."""
    return (comment_rows.filter(F.col("id") >= 0)
            .groupBy("id").agg(F.min("parent_id").alias("parent_id")))


def thread_roots(nodes: DataFrame) -> DataFrame:
    """``id, root_id, depth`` for every node; NULL root and depth on or into a cycle.

    A parent that is not a node ends the walk at the child, which is then a root.
    """
    checkpoint_dir(nodes.sparkSession)
    nodes = nodes.checkpoint()
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    top = nodes.filter("parent_id IS NULL").select(
        "id", F.col("id").alias("ancestor"), zero.alias("distance"), F.lit(True).alias("done"))
    parents = nodes.select(F.col("id").alias("found"))
    is_root = F.col("found").isNull()
    replies = nodes.filter("parent_id IS NOT NULL").join(parents, F.col("parent_id") == F.col("found"), "left").select(
        "id", F.coalesce("found", "id").alias("ancestor"), F.when(is_root, zero).otherwise(one).alias("distance"),
        is_root.alias("done")).checkpoint()
    settled, pending = top.union(replies.filter("done")), replies.filter("NOT done")
    while True:
        onward = settled.union(pending).toDF("ancestor", "next", "further", "next_done")
        moved = pending.join(onward, "ancestor").select(
            "id", F.col("next").alias("ancestor"), (F.col("distance") + F.col("further")).alias("distance"),
            F.col("next_done").alias("done")).checkpoint()
        arrived = moved.filter("done")
        if arrived.isEmpty():
            break
        settled, pending = settled.union(arrived), moved.filter("NOT done")
    return settled.union(pending).select(
        "id", F.when(F.col("done"), F.col("ancestor")).alias("root_id"),
        F.when(F.col("done"), F.col("distance").cast("int")).alias("depth"))
