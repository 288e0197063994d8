WITH sw AS (SELECT list(word) AS words FROM (@stop_words@)),
v AS (SELECT * FROM comment_rows WHERE comment_text IS NOT NULL AND target IS NOT NULL AND id >= 0),
m AS (SELECT id, max(toxicity_annotator_count) AS mt FROM v GROUP BY id),
top AS (SELECT v.* FROM v JOIN m ON v.id = m.id AND v.toxicity_annotator_count = m.mt),
c AS (SELECT id, max(CASE WHEN target >= 0.5 OR (lower(target::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS toxic FROM top GROUP BY id),
t AS (SELECT DISTINCT id,
             CASE WHEN regexp_matches(comment_text, '^[ \t\n\x0B\f\r]+$') THEN []::VARCHAR[]
                  ELSE regexp_split_to_array(regexp_replace(lower(comment_text), '[ \t\n\x0B\f\r]+$', ''),
                                             '[ \t\n\x0B\f\r]') END AS words
      FROM top),
tt AS (SELECT DISTINCT id, token FROM (SELECT id, unnest(words) AS token FROM t), sw
       WHERE token <> '' AND NOT list_contains(sw.words, token)),
k AS (SELECT token, count(*) AS n_comments, sum(c.toxic) AS n_toxic FROM tt JOIN c USING (id)
      GROUP BY token HAVING count(*) >= 20),
base AS (SELECT sum(toxic)::DOUBLE / count(*) AS r FROM c),
l AS (SELECT token, n_comments, n_toxic, (n_toxic / n_comments) / (SELECT r FROM base) AS lift FROM k)
SELECT row_number() OVER (ORDER BY lift DESC, n_comments DESC, encode(token))::INTEGER AS rank,
       token, n_comments, n_toxic, lift
FROM l ORDER BY lift DESC, n_comments DESC, encode(token) LIMIT 50
