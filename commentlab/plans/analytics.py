"""Moderation analytics over the annotated comments.

Every report first reduces the valid rows to one row per comment id
(``comments_per_id``), then aggregates comments by a dimension. Both steps
are hash aggregations with a map-side partial phase, so hot articles or
publications (one article holds a large share of comments) do not skew tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlab.functions.columns import ALL_IDENTITY_COLUMNS, utc_date
from commentlab.operators.clean import filter_valid
from commentlab.operators.comments import comments_per_id
from commentlab.operators.text import exploded_tokens, stop_free_tokens
from commentlab.operators.threads import thread_nodes


def _share(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def toxicity_rate_by_publication(comment_rows: DataFrame, publications: DataFrame) -> DataFrame:
    """Comments and toxic share per publication, including publications without comments
    and publication ids missing from the publications table."""
    valid = filter_valid(comment_rows.select("id", "target", "comment_text", "publication_id",
                                             "toxicity_annotator_count"))
    per_pub = (comments_per_id(valid, identities=[])
               .groupBy("publication_id")
               .agg(F.count(F.lit(1)).alias("n_comments"), F.sum("toxic").alias("n_toxic")))
    pubs = publications.select("publication_id", "title")
    out = pubs.join(per_pub, "publication_id", "full_outer")
    return out.select(
        "publication_id", "title",
        F.coalesce("n_comments", F.lit(0)).cast("bigint").alias("n_comments"),
        F.coalesce("n_toxic", F.lit(0)).cast("bigint").alias("n_toxic"),
    ).withColumn("toxic_share", _share("n_toxic", "n_comments"))


def toxicity_rate_by_article(comment_rows: DataFrame) -> DataFrame:
    """Comment volume, toxic share and mean score per article."""
    valid = filter_valid(comment_rows.select("id", "target", "comment_text", "article_id",
                                             "toxicity_annotator_count"))
    per_id = comments_per_id(valid, identities=[])
    return (per_id.groupBy("article_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_comments"),
                 F.sum("toxic").cast("bigint").alias("n_toxic"),
                 F.avg("best_target").alias("mean_target"))
            .withColumn("toxic_share", _share("n_toxic", "n_comments"))
            .select("article_id", "n_comments", "n_toxic", "toxic_share", "mean_target"))


def daily_toxicity_trend(comment_rows: DataFrame) -> DataFrame:
    """New comments and toxic ones per UTC posting day (a comment's earliest posting time)."""
    valid = filter_valid(comment_rows.select("id", "target", "comment_text", "created_date",
                                             "toxicity_annotator_count"))
    per_id = comments_per_id(valid, identities=[]).filter(F.col("first_created").isNotNull())
    day = utc_date("first_created")
    return (per_id.groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_comments"),
                 F.sum("toxic").cast("bigint").alias("n_toxic"))
            .withColumn("toxic_share", _share("n_toxic", "n_comments")))


def identity_toxicity_rates(comment_rows: DataFrame, identities: list[str] | None = None) -> DataFrame:
    """Per identity: comments mentioning it (score >= 0.5) and how many of those are toxic.

    One aggregation over the per-id table produces all identities at once; the
    result is unpivoted into one row per identity.
    """
    identities = identities or ALL_IDENTITY_COLUMNS
    cols = ["id", "target", "comment_text", "toxicity_annotator_count", *identities]
    per_id = comments_per_id(filter_valid(comment_rows.select(*cols)), identities=identities)
    aggs = []
    for ident in identities:
        m = F.col(f"mentions_{ident}")
        aggs += [F.sum(m).alias(f"m_{ident}"), F.sum(m * F.col("toxic")).alias(f"t_{ident}")]
    wide = per_id.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i).alias("identity"),
                 F.coalesce(F.col(f"m_{i}"), F.lit(0)).cast("bigint").alias("n_mentioned"),
                 F.coalesce(F.col(f"t_{i}"), F.lit(0)).cast("bigint").alias("n_toxic"))
        for i in identities]))
    out = wide.select(stacked.alias("r")).select("r.*")
    return out.withColumn("toxic_share", _share("n_toxic", "n_mentioned"))


def toxic_term_lift(comment_rows: DataFrame, top: int = 50, min_comments: int = 20) -> DataFrame:
    """Tokens most over-represented in toxic comments: lift = P(toxic | token) / P(toxic).

    A comment's tokens come from its rows with the greatest annotator count.
    Those rows are found by joining the rows to the per-id maximum (a shuffle
    join that adaptive execution splits if one id is hot), and tokens are made
    distinct per comment before counting.
    """
    valid = filter_valid(comment_rows.select("id", "target", "comment_text", "toxicity_annotator_count"))
    per_id = comments_per_id(valid, identities=[]).select("id", "n_annotators", "toxic")
    top_rows = (valid.join(per_id, "id")
                .filter(F.col("toxicity_annotator_count") == F.col("n_annotators"))
                .select("id", "comment_text", "toxic")
                .dropDuplicates(["id", "comment_text"]))
    toks = (exploded_tokens(stop_free_tokens(top_rows), keep=["id", "toxic"], distinct=True)
            .dropDuplicates(["id", "token"]))
    per_token = (toks.groupBy("token")
                 .agg(F.count(F.lit(1)).cast("bigint").alias("n_comments"),
                      F.sum("toxic").cast("bigint").alias("n_toxic"))
                 .filter(F.col("n_comments") >= min_comments))
    totals = per_id.agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("c"))
    base_rate = totals.select((F.col("t") / F.col("c")).alias("r")).scalar()
    lifted = per_token.withColumn("lift", (F.col("n_toxic") / F.col("n_comments")) / base_rate)
    order = [F.col("lift").desc(), F.col("n_comments").desc(), F.col("token").asc()]
    best = lifted.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "token", "n_comments", "n_toxic", "lift")


def target_quantiles(comment_rows: DataFrame, quantiles=(0.5, 0.9, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the toxicity score per publication (NaN excluded).

    ``percentile_approx`` keeps a mergeable sketch per group, so a publication
    with most of the comments is summarised by partial sketches on every task.
    """
    valid = filter_valid(comment_rows.select("id", "target", "comment_text", "publication_id"))
    vals = valid.filter(~F.isnan("target"))
    q = F.percentile_approx("target", list(quantiles), accuracy)
    out = vals.groupBy("publication_id").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select("publication_id", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def publication_daily_trend(comment_rows: DataFrame) -> DataFrame:
    """New comments and toxic share per publication and UTC posting day.

    A comment counts once, on the day of its earliest posting time, for the
    smallest publication among its rows with the greatest annotator count.
    """
    valid = filter_valid(comment_rows.select("id", "target", "comment_text", "publication_id", "created_date",
                                             "toxicity_annotator_count"))
    per_id = comments_per_id(valid, identities=[]).filter(F.col("first_created").isNotNull())
    return (per_id.groupBy("publication_id", utc_date("first_created").alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_comments"),
                 F.sum("toxic").cast("bigint").alias("n_toxic"))
            .withColumn("toxic_share", _share("n_toxic", "n_comments")))


def reply_toxicity_by_parent(comment_rows: DataFrame) -> DataFrame:
    """How often replies are toxic, per publication and by whether their parent is toxic.

    A reply whose parent is no valid comment, or the reply itself, is left out.
    """
    valid = filter_valid(comment_rows.select("id", "target", "comment_text", "publication_id",
                                             "toxicity_annotator_count"))
    found = comments_per_id(valid, identities=[]).select("id", "toxic", "publication_id")
    parents = thread_nodes(comment_rows.select("id", "parent_id")).filter("parent_id != id")
    answered = found.select(F.col("id").alias("parent_id"), F.col("toxic").alias("parent_toxic"))
    replies = found.join(parents, "id").join(answered, "parent_id")
    return (replies.groupBy("publication_id", "parent_toxic")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_replies"), F.sum("toxic").cast("bigint").alias("n_toxic"))
            .withColumn("toxic_share", _share("n_toxic", "n_replies")))
