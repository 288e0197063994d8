WITH v AS (SELECT * FROM comment_rows WHERE comment_text IS NOT NULL AND target IS NOT NULL AND id >= 0),
d AS (SELECT id, min(created_date) AS first_created FROM v GROUP BY id),
c AS (SELECT c.id, c.toxic, d.first_created FROM (@comments_per_id@) c JOIN d USING (id))
SELECT (first_created AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_comments, sum(toxic) AS n_toxic,
       sum(toxic) / count(*) AS toxic_share
FROM c WHERE first_created IS NOT NULL GROUP BY 1
