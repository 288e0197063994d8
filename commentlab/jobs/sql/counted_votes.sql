SELECT * EXCLUDE (rn) FROM (
  SELECT v.*, row_number() OVER (PARTITION BY comment_id, worker_id
                                 ORDER BY rated_at DESC, coalesce(toxic, -1) DESC) AS rn
  FROM rater_votes v
  WHERE comment_id IN (SELECT id FROM unscored_comments))
WHERE rn = 1 AND toxic IS NOT NULL
