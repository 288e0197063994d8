WITH s AS (
  SELECT comment_text,
         CASE WHEN ('0x' || substr(md5('split:' || id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.2
              THEN 'test' ELSE 'train' END AS split
  FROM comment_rows WHERE comment_text IS NOT NULL AND target IS NOT NULL AND id >= 0),
t AS (SELECT comment_text, count(*) FILTER (WHERE split = 'test') AS test_rows,
             max(CASE WHEN split = 'train' THEN 1 ELSE 0 END) AS in_train
      FROM s GROUP BY comment_text)
SELECT sum(test_rows) AS n_test_rows,
       coalesce(sum(test_rows) FILTER (WHERE in_train = 1), 0) AS n_test_rows_seen_in_train,
       count(*) FILTER (WHERE in_train = 1 AND test_rows > 0) AS n_shared_texts,
       coalesce(sum(test_rows) FILTER (WHERE in_train = 1), 0) / sum(test_rows) AS leaked_share
FROM t
