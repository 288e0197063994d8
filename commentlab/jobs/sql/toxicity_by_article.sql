SELECT article_id, count(*) AS n_comments, sum(toxic) AS n_toxic, sum(toxic) / count(*) AS toxic_share,
       avg(best_target) AS mean_target
FROM (@comments_per_id@) GROUP BY article_id
