WITH v AS (@counted_votes@),
t AS (SELECT comment_id, sum(toxic) AS yes, count(*) AS n FROM v GROUP BY comment_id),
j AS (SELECT v.worker_id, v.toxic,
             CASE WHEN t.yes - v.toxic > (t.n - t.yes) - (1 - v.toxic) THEN 1
                  WHEN (t.n - t.yes) - (1 - v.toxic) > t.yes - v.toxic THEN 0 END AS maj
      FROM v JOIN t USING (comment_id))
SELECT worker_id, count(*) AS n_votes, avg(toxic) AS toxic_rate, count(maj) AS n_comparable,
       avg(CASE WHEN maj IS NOT NULL THEN (toxic = maj)::INTEGER END) AS agreement
FROM j GROUP BY worker_id
