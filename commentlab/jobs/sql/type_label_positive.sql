WITH s AS (
  SELECT id, list_max([
           {'v': CASE WHEN (lower(severe_toxicity::VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE coalesce(severe_toxicity, 0.0) END, 'k': 'severe_toxicity'},
           {'v': CASE WHEN (lower(threat::VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE coalesce(threat, 0.0) END, 'k': 'threat'},
           {'v': CASE WHEN (lower(obscene::VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE coalesce(obscene, 0.0) END, 'k': 'obscene'},
           {'v': CASE WHEN (lower(insult::VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE coalesce(insult, 0.0) END, 'k': 'insult'},
           {'v': CASE WHEN (lower(identity_attack::VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE coalesce(identity_attack, 0.0) END, 'k': 'identity_attack'}
         ]) AS best
  FROM comment_rows)
SELECT id, CASE WHEN best.v > 0 THEN best.k ELSE 'NotApplicable' END AS toxicity_type FROM s
