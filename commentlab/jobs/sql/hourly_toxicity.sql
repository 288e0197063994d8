WITH v AS (
  SELECT date_trunc('hour', created_date AT TIME ZONE 'UTC') AS window_start, id,
         max(CASE WHEN target >= 0.5 OR (lower(target::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS toxic
  FROM comment_rows
  WHERE comment_text IS NOT NULL AND target IS NOT NULL AND id >= 0 AND created_date IS NOT NULL
  GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_comments, sum(toxic) AS n_toxic
FROM v GROUP BY window_start
