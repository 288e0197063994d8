WITH p AS (
  SELECT list_max([{'v': coalesce(severe_toxicity, 0.0), 'k': 'severe_toxicity'}, {'v': coalesce(threat, 0.0), 'k': 'threat'}, {'v': coalesce(obscene, 0.0), 'k': 'obscene'}, {'v': coalesce(insult, 0.0), 'k': 'insult'}, {'v': coalesce(identity_attack, 0.0), 'k': 'identity_attack'}, {'v': 0.0, 'k': 'NotApplicable'}]).k AS label,
         CASE WHEN regexp_matches(lower(c.comment_text), '(^|[^\p{L}\p{Nd}])(idiot|moron|stupid|liar)($|[^\p{L}\p{Nd}])')
              THEN 'insult' ELSE 'threat' END AS prediction
  FROM comment_rows c
  WHERE c.comment_text IS NOT NULL AND c.target IS NOT NULL AND c.id >= 0),
k AS (SELECT label AS cls FROM p UNION SELECT prediction FROM p),
m AS (SELECT k.cls,
             (SELECT count(*) FROM p WHERE label = k.cls) AS support,
             (SELECT count(*) FROM p WHERE prediction = k.cls) AS predicted,
             (SELECT count(*) FROM p WHERE label = k.cls AND prediction = k.cls) AS correct FROM k),
f AS (SELECT *, CASE WHEN predicted > 0 THEN correct / predicted ELSE 0 END AS precision,
                CASE WHEN support > 0 THEN correct / support ELSE 0 END AS recall FROM m)
SELECT cls AS class, support, predicted, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM f
