SELECT id, reason FROM (
  SELECT id,
         CASE WHEN id IS NULL OR id < 0 THEN 'bad_id'
              WHEN comment_text IS NULL THEN 'null_text'
              WHEN target IS NULL THEN 'null_target' END AS reason
  FROM comment_rows)
WHERE reason IS NOT NULL
