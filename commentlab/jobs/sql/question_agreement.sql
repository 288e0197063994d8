WITH long AS (
  SELECT comment_id, worker_id, rated_at, unnest(['toxic', 'severe_toxic', 'obscene', 'threat', 'insult',
         'identity_attack', 'sexual_explicit']) AS question,
         unnest([toxic, severe_toxic, obscene, threat, insult, identity_attack, sexual_explicit]) AS answer
  FROM rater_votes WHERE comment_id IN (SELECT id FROM unscored_comments)),
latest AS (
  SELECT * FROM long QUALIFY row_number() OVER (PARTITION BY question, comment_id, worker_id
                                                ORDER BY rated_at DESC, answer DESC NULLS LAST) = 1),
sized AS (SELECT *, count(*) OVER (PARTITION BY question, comment_id) AS m FROM latest WHERE answer IS NOT NULL),
kept AS (SELECT *, count(*) OVER (PARTITION BY question, comment_id, answer) AS same,
                count(*) OVER (PARTITION BY question, answer) AS same_anywhere,
                count(*) OVER (PARTITION BY question) AS n FROM sized WHERE m > 1),
shares AS (SELECT question, count(DISTINCT comment_id) AS n_comments, count(*) AS n_answers,
                  avg((m - same) / (m - 1)) AS observed, avg((n - same_anywhere) / (n - 1)) AS expected
           FROM kept GROUP BY question)
SELECT question, coalesce(n_comments, 0) AS n_comments, coalesce(n_answers, 0) AS n_answers, observed, expected,
       CASE WHEN expected > 0 THEN 1 - observed / expected END AS alpha
FROM (SELECT DISTINCT question FROM long) LEFT JOIN shares USING (question)
