SELECT comment_id AS id, count(*) AS toxicity_annotator_count, avg(toxic) AS target,
       avg(severe_toxic) AS severe_toxicity, avg(obscene) AS obscene, avg(identity_attack) AS identity_attack,
       avg(insult) AS insult, avg(threat) AS threat, avg(sexual_explicit) AS sexual_explicit
FROM (@counted_votes@) GROUP BY comment_id
