WITH r AS (SELECT * FROM (@thread_roots@) WHERE root_id IS NOT NULL),
c AS (@comments_per_id@)
SELECT r.root_id, count(*) AS n_comments, coalesce(sum(c.toxic), 0) AS n_toxic, max(r.depth)::INTEGER AS max_depth
FROM r LEFT JOIN c USING (id) GROUP BY r.root_id
