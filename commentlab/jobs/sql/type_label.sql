SELECT id,
       list_max([
         {'v': coalesce(severe_toxicity, 0.0), 'k': 'severe_toxicity'},
         {'v': coalesce(threat, 0.0), 'k': 'threat'},
         {'v': coalesce(obscene, 0.0), 'k': 'obscene'},
         {'v': coalesce(insult, 0.0), 'k': 'insult'},
         {'v': coalesce(identity_attack, 0.0), 'k': 'identity_attack'},
         {'v': 0.0, 'k': 'NotApplicable'}]).k AS toxicity_type
FROM comment_rows
