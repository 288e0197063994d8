WITH c AS (@comments_per_id@),
p AS (SELECT publication_id, count(*) AS n_comments, sum(toxic) AS n_toxic FROM c GROUP BY publication_id)
SELECT coalesce(pub.publication_id, p.publication_id) AS publication_id, pub.title,
       coalesce(p.n_comments, 0) AS n_comments, coalesce(p.n_toxic, 0) AS n_toxic,
       CASE WHEN coalesce(p.n_comments, 0) > 0 THEN p.n_toxic / p.n_comments END AS toxic_share
FROM publications pub FULL OUTER JOIN p ON pub.publication_id = p.publication_id
