WITH d AS (SELECT DISTINCT * FROM comment_rows WHERE id >= 0),
m AS (SELECT id, max(toxicity_annotator_count) AS mt FROM d GROUP BY id),
top AS (SELECT d.* FROM d JOIN m ON d.id = m.id AND d.toxicity_annotator_count = m.mt),
base AS (SELECT * FROM top WHERE id IN (SELECT id FROM top GROUP BY id HAVING count(*) = 1)),
r AS (
  SELECT id, revised_at, lower(trim(action)) AS action, comment_text, target, severe_toxicity, obscene,
         identity_attack, insult, threat, toxicity_annotator_count,
         CASE lower(trim(action)) WHEN 'remove' THEN 0 WHEN 'add' THEN 1 ELSE 2 END AS action_rank
  FROM score_revisions WHERE lower(trim(action)) IN ('remove', 'add', 'rescore')),
o AS (
  SELECT *, row_number() OVER (
           PARTITION BY id
           ORDER BY revised_at, action_rank, coalesce(toxicity_annotator_count, -1),
                    coalesce(target, '-inf'::DOUBLE), action, comment_text NULLS FIRST, target NULLS FIRST,
                    severe_toxicity NULLS FIRST, obscene NULLS FIRST, identity_attack NULLS FIRST,
                    insult NULLS FIRST, threat NULLS FIRST, toxicity_annotator_count NULLS FIRST) AS k
  FROM r),
last AS (
  SELECT id, max(k) FILTER (WHERE action IN ('add', 'remove')) AS ks, max(k) FILTER (WHERE action = 'rescore') AS kr
  FROM o GROUP BY id),
s AS (SELECT o.* FROM o JOIN last ON o.id = last.id AND o.k = last.ks),
rr AS (SELECT o.* FROM o JOIN last ON o.id = last.id AND o.k = last.kr AND (last.ks IS NULL OR last.kr > last.ks)),
ids AS (SELECT id FROM base UNION SELECT id FROM r),
final AS (
  SELECT i.id,
         CASE WHEN s.id IS NOT NULL THEN s.action = 'add' ELSE b.id IS NOT NULL END AS present,
         CASE WHEN s.action = 'add' THEN s.comment_text ELSE b.comment_text END AS comment_text,
         CASE WHEN rr.id IS NOT NULL THEN rr.target WHEN s.action = 'add' THEN s.target ELSE b.target END AS target,
         CASE WHEN rr.id IS NOT NULL THEN rr.severe_toxicity WHEN s.action = 'add' THEN s.severe_toxicity
              ELSE b.severe_toxicity END AS severe_toxicity,
         CASE WHEN rr.id IS NOT NULL THEN rr.obscene WHEN s.action = 'add' THEN s.obscene ELSE b.obscene END AS obscene,
         CASE WHEN rr.id IS NOT NULL THEN rr.identity_attack WHEN s.action = 'add' THEN s.identity_attack
              ELSE b.identity_attack END AS identity_attack,
         CASE WHEN rr.id IS NOT NULL THEN rr.insult WHEN s.action = 'add' THEN s.insult ELSE b.insult END AS insult,
         CASE WHEN rr.id IS NOT NULL THEN rr.threat WHEN s.action = 'add' THEN s.threat ELSE b.threat END AS threat,
         CASE WHEN rr.id IS NOT NULL THEN rr.toxicity_annotator_count
              WHEN s.action = 'add' THEN s.toxicity_annotator_count
              ELSE b.toxicity_annotator_count END AS toxicity_annotator_count,
         CASE WHEN rr.id IS NOT NULL THEN rr.revised_at WHEN s.action = 'add' THEN s.revised_at END AS last_revised_at
  FROM ids i LEFT JOIN base b ON b.id = i.id LEFT JOIN s ON s.id = i.id LEFT JOIN rr ON rr.id = i.id)
SELECT id, comment_text, target, severe_toxicity, obscene, identity_attack, insult, threat,
       toxicity_annotator_count, last_revised_at
FROM final WHERE present
