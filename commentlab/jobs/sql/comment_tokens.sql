SELECT id,
       CASE WHEN regexp_matches(comment_text, '^[ \t\n\x0B\f\r]+$') THEN []::VARCHAR[]
            ELSE regexp_split_to_array(regexp_replace(lower(comment_text), '[ \t\n\x0B\f\r]+$', ''),
                                       '[ \t\n\x0B\f\r]') END AS words
FROM comment_rows
WHERE comment_text IS NOT NULL
