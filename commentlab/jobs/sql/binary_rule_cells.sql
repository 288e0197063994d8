WITH p AS (
  SELECT CASE WHEN target < 0.5 THEN 0 ELSE 1 END AS label,
         regexp_matches(lower(comment_text), '(^|[^\p{L}\p{Nd}])(idiot|moron|stupid|liar|scum|trash)($|[^\p{L}\p{Nd}])')::INTEGER AS prediction
  FROM comment_rows WHERE comment_text IS NOT NULL AND target IS NOT NULL AND id >= 0),
g AS (SELECT l.label, q.prediction FROM (VALUES (0), (1)) l(label), (VALUES (0), (1)) q(prediction))
SELECT g.label, g.prediction, count(p.label) AS n
FROM g LEFT JOIN p ON p.label = g.label AND p.prediction = g.prediction
GROUP BY ALL
