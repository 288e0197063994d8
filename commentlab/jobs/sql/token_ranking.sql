WITH sw AS (SELECT list(word) AS words FROM (@stop_words@)),
d AS (SELECT DISTINCT id, comment_text FROM comment_rows
      WHERE comment_text IS NOT NULL AND target IS NOT NULL AND id >= 0),
t AS (SELECT d.id,
             CASE WHEN regexp_matches(d.comment_text, '^[ \t\n\x0B\f\r]+$') THEN []::VARCHAR[]
                  ELSE regexp_split_to_array(regexp_replace(lower(d.comment_text), '[ \t\n\x0B\f\r]+$', ''),
                                             '[ \t\n\x0B\f\r]') END AS words
      FROM d),
o AS (SELECT t.id, unnest(t.words) AS token FROM t),
k AS (SELECT token, count(*) AS n_occurrences, count(DISTINCT id) AS n_comments
      FROM o, sw WHERE token <> '' AND NOT list_contains(sw.words, token) GROUP BY token)
SELECT row_number() OVER (ORDER BY n_occurrences DESC, encode(token))::INTEGER AS rank, token, n_occurrences, n_comments
FROM k ORDER BY n_occurrences DESC, encode(token) LIMIT 100
