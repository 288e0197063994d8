SELECT id, target, CASE WHEN target < 0.5 THEN 0 ELSE 1 END AS label
FROM comment_rows
WHERE target IS NOT NULL
