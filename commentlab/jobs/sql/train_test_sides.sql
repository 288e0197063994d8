SELECT id,
       CASE WHEN ('0x' || substr(md5('split:' || id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.2
            THEN 'test' ELSE 'train' END AS split
FROM comment_rows
WHERE comment_text IS NOT NULL AND target IS NOT NULL AND id >= 0
