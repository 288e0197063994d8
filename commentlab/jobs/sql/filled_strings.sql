SELECT id, coalesce(comment_text, '0.0') AS comment_text, coalesce(rating, '0.0') AS rating, target
FROM comment_rows
