WITH s AS (
  SELECT id, list_max([
           {'v': CASE WHEN (lower(asian::VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE coalesce(asian, 0.0) END, 'k': 'asian'},
           {'v': CASE WHEN (lower(buddhist::VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE coalesce(buddhist, 0.0) END, 'k': 'buddhist'},
           {'v': CASE WHEN (lower(transgender::VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE coalesce(transgender, 0.0) END, 'k': 'transgender'},
           {'v': CASE WHEN (lower(bisexual::VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE coalesce(bisexual, 0.0) END, 'k': 'bisexual'},
           {'v': CASE WHEN (lower(black::VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE coalesce(black, 0.0) END, 'k': 'black'},
           {'v': CASE WHEN (lower(male::VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE coalesce(male, 0.0) END, 'k': 'male'},
           {'v': CASE WHEN (lower(female::VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE coalesce(female, 0.0) END, 'k': 'female'},
           {'v': CASE WHEN (lower(jewish::VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE coalesce(jewish, 0.0) END, 'k': 'jewish'},
           {'v': CASE WHEN (lower(latino::VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE coalesce(latino, 0.0) END, 'k': 'latino'},
           {'v': CASE WHEN (lower(white::VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE coalesce(white, 0.0) END, 'k': 'white'},
           {'v': CASE WHEN (lower(christian::VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE coalesce(christian, 0.0) END, 'k': 'christian'},
           {'v': CASE WHEN (lower(muslim::VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE coalesce(muslim, 0.0) END, 'k': 'muslim'},
           {'v': CASE WHEN (lower(atheist::VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE coalesce(atheist, 0.0) END, 'k': 'atheist'}
         ]) AS best
  FROM comment_rows)
SELECT id, CASE WHEN best.v > 0 THEN best.k ELSE 'NotApplicable' END AS toxicity_topic FROM s
