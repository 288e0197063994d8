SELECT id, target, comment_text
FROM comment_rows
WHERE comment_text IS NOT NULL AND target IS NOT NULL AND id >= 0
