WITH s AS (SELECT * FROM (@vote_scores@) WHERE toxicity_annotator_count >= 3),
u AS (SELECT DISTINCT id, comment_text FROM unscored_comments WHERE comment_text IS NOT NULL)
SELECT u.id, u.comment_text, CASE WHEN s.target < 0.5 THEN 0 ELSE 1 END AS target,
       list_max([{'v': coalesce(s.severe_toxicity, 0.0), 'k': 'severe_toxicity'},
                 {'v': coalesce(s.threat, 0.0), 'k': 'threat'},
                 {'v': coalesce(s.obscene, 0.0), 'k': 'obscene'},
                 {'v': coalesce(s.insult, 0.0), 'k': 'insult'},
                 {'v': coalesce(s.identity_attack, 0.0), 'k': 'identity_attack'},
                 {'v': 0.0, 'k': 'NotApplicable'}]).k AS toxicity_type
FROM u JOIN s USING (id)
