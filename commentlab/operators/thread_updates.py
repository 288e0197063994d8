"""Reply threads kept up to date as comments arrive in any order.

What is known of each comment id is one row:

========= ===================================================================
id        the comment
parent_id smallest parent seen so far
rating    twice the greatest annotator count of its valid rows, plus 1 if any
          row with that count is toxic; NULL without valid rows
thread    id of its thread's root; -1 on a cycle of replies or leading into one
========= ===================================================================

Parents only get smaller and ratings only greater, so neither repeated rows nor
their order matter. Threads are not followed comment by comment again: a thread
that stays in one piece counts as a single node, whatever its size. Only new
comments, and threads in which a reply got another parent, are taken apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.functions.columns import is_toxic
from commentlab.operators.comments import COUNT_COL
from commentlab.operators.threads import thread_roots
from commentlab.session import scratch_path

COMMENTS = "id long, parent_id long, rating long, thread long"
THREADS = "root_id long, n_comments long, n_toxic long"
NO_THREAD = -1


def stored(df: DataFrame) -> DataFrame:
    """The rows written to the shared folder and read back.

    Unlike a checkpoint, whose estimated size multiplies with every join behind
    it, the files tell the planner how small the rows are.
    """
    path = scratch_path(df.sparkSession, "thread-updates")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def arrivals(rows: DataFrame) -> DataFrame:
    """(id, parent_id, rating) of the comments among new rows; negative and NULL ids are dropped."""
    rated = F.col("comment_text").isNotNull() & F.col("target").isNotNull()
    rating = F.col(COUNT_COL).cast("long") * 2 + is_toxic("target").cast("long")
    return rows.filter(F.col("id") >= 0).groupBy(F.col("id").cast("long").alias("id")).agg(
        F.min(F.col("parent_id").cast("long")).alias("parent_id"), F.max(F.when(rated, rating)).alias("rating"))


def changed_comments(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """Rows of ``known`` that ``arrived`` adds or changes, with their thread and rating before.

    ``was_thread`` is NULL for new comments.
    """
    before = known.select("id", F.col("parent_id").alias("was_parent"), F.col("rating").alias("was_rating"),
                          F.col("thread").alias("was_thread"))
    parent, rating = F.least("parent_id", "was_parent"), F.greatest("rating", "was_rating")
    is_new = F.col("was_thread").isNull()
    news = arrived.join(before, "id", "left").select(
        "id", parent.alias("parent_id"), rating.alias("rating"), "was_thread", "was_rating",
        (is_new | ~parent.eqNullSafe(F.col("was_parent"))).alias("relinked"),
        (~rating.eqNullSafe(F.col("was_rating"))).alias("rerated")).filter("relinked OR rerated")
    news = stored(news)
    no = F.lit(False)
    rows = before.join(news, "id", "left_anti").select(
        "id", F.col("was_parent").alias("parent_id"), F.col("was_rating").alias("rating"), "was_thread", "was_rating",
        no.alias("relinked"), no.alias("rerated")).union(news)

    # A thread whose root finds a parent moves as a whole; one that changes further down is taken apart.
    torn = news.filter("relinked AND was_thread != id").select("was_thread", F.lit(True).alias("torn")).distinct()
    rows = rows.join(torn, "was_thread", "left").withColumn("loose", is_new | F.col("torn").isNotNull())
    node = F.when(F.col("loose"), F.col("id")).otherwise(F.col("was_thread"))

    # Links between nodes: loose comments, and roots whose parent is new to them.
    born = news.filter(is_new).select(F.col("id").alias("parent_id"), F.lit(True).alias("born"))
    moving = rows.filter("NOT loose AND id = was_thread AND parent_id IS NOT NULL").join(born, "parent_id", "left") \
        .filter("relinked OR born")
    places = rows.select(F.col("id").alias("parent_id"), node.alias("link"))
    links = rows.filter("loose").select("id", "parent_id").union(moving.select("id", "parent_id")) \
        .join(places, "parent_id", "left").select("id", F.col("link").alias("parent_id"))
    links = stored(links)
    reached = links.select(F.col("parent_id").alias("id")).filter("id IS NOT NULL").distinct() \
        .join(links, "id", "left_anti").select("id", F.when(F.col("id") == NO_THREAD, F.col("id")).alias("parent_id"))
    roots = thread_roots(links.union(reached)).select(
        F.col("id").alias("node"), F.coalesce("root_id", F.lit(NO_THREAD)).alias("root_id"))

    thread = F.coalesce("root_id", "was_thread")
    return rows.join(roots, node == F.col("node"), "left").filter(
        F.col("relinked") | F.col("rerated") | ~thread.eqNullSafe(F.col("was_thread"))).select(
        "id", "parent_id", "rating", thread.alias("thread"), "was_thread", "was_rating")


def changed_threads(changes: DataFrame) -> DataFrame:
    """By how much changed comments alter each thread's number of comments and of toxic ones."""
    toxic = lambda rating: F.coalesce(F.pmod(F.col(rating), F.lit(2)), F.lit(0)).cast("long")
    one = F.lit(1).cast("long")
    left = changes.filter("was_thread IS NOT NULL").select(
        F.col("was_thread").alias("root_id"), (-one).alias("n_comments"), (-toxic("was_rating")).alias("n_toxic"))
    joined = changes.select("thread", one, toxic("rating"))
    return left.union(joined).filter(F.col("root_id") != NO_THREAD).groupBy("root_id").agg(
        F.sum("n_comments").alias("n_comments"), F.sum("n_toxic").alias("n_toxic")) \
        .filter("n_comments != 0 OR n_toxic != 0")
