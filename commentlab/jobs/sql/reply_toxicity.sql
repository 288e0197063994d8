WITH c AS (@comments_per_id@),
parents AS (SELECT id, min(parent_id) AS parent_id FROM comment_rows GROUP BY id)
SELECT r.publication_id, p.toxic AS parent_toxic, count(*) AS n_replies, sum(r.toxic) AS n_toxic,
       avg(r.toxic) AS toxic_share
FROM c r JOIN parents l ON l.id = r.id JOIN c p ON p.id = l.parent_id
WHERE p.id <> r.id
GROUP BY r.publication_id, p.toxic
