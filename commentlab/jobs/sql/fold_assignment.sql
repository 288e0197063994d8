SELECT id,
       floor(('0x' || substr(md5('fold:' || id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 * 3)::INTEGER AS fold
FROM comment_rows
WHERE comment_text IS NOT NULL AND target IS NOT NULL AND id >= 0
