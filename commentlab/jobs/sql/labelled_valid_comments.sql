SELECT id,
       CASE WHEN target < 0.5 THEN 0 ELSE 1 END AS target_label,
       list_max([{'v': coalesce(severe_toxicity, 0.0), 'k': 'severe_toxicity'}, {'v': coalesce(threat, 0.0), 'k': 'threat'}, {'v': coalesce(obscene, 0.0), 'k': 'obscene'}, {'v': coalesce(insult, 0.0), 'k': 'insult'}, {'v': coalesce(identity_attack, 0.0), 'k': 'identity_attack'}, {'v': 0.0, 'k': 'NotApplicable'}]).k AS toxicity_type,
       list_max([{'v': coalesce(asian, 0.0), 'k': 'asian'}, {'v': coalesce(buddhist, 0.0), 'k': 'buddhist'}, {'v': coalesce(transgender, 0.0), 'k': 'transgender'}, {'v': coalesce(bisexual, 0.0), 'k': 'bisexual'}, {'v': coalesce(black, 0.0), 'k': 'black'}, {'v': coalesce(male, 0.0), 'k': 'male'}, {'v': coalesce(female, 0.0), 'k': 'female'}, {'v': coalesce(jewish, 0.0), 'k': 'jewish'}, {'v': coalesce(latino, 0.0), 'k': 'latino'}, {'v': coalesce(white, 0.0), 'k': 'white'}, {'v': coalesce(christian, 0.0), 'k': 'christian'}, {'v': coalesce(muslim, 0.0), 'k': 'muslim'}, {'v': coalesce(atheist, 0.0), 'k': 'atheist'}, {'v': 0.0, 'k': 'NotApplicable'}]).k AS toxicity_topic
FROM comment_rows
WHERE comment_text IS NOT NULL AND target IS NOT NULL AND id >= 0
