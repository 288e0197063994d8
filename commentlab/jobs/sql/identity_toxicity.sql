WITH v AS (SELECT * FROM comment_rows WHERE comment_text IS NOT NULL AND target IS NOT NULL AND id >= 0),
m AS (SELECT id, max(toxicity_annotator_count) AS mt FROM v GROUP BY id),
top AS (SELECT v.* FROM v JOIN m ON v.id = m.id AND v.toxicity_annotator_count = m.mt),
c AS (
SELECT id, max(CASE WHEN target >= 0.5 OR (lower(target::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS toxic,
       max(CASE WHEN asian >= 0.5 AND NOT (lower(asian::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_asian,
       max(CASE WHEN atheist >= 0.5 AND NOT (lower(atheist::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_atheist,
       max(CASE WHEN bisexual >= 0.5 AND NOT (lower(bisexual::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_bisexual,
       max(CASE WHEN black >= 0.5 AND NOT (lower(black::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_black,
       max(CASE WHEN buddhist >= 0.5 AND NOT (lower(buddhist::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_buddhist,
       max(CASE WHEN christian >= 0.5 AND NOT (lower(christian::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_christian,
       max(CASE WHEN female >= 0.5 AND NOT (lower(female::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_female,
       max(CASE WHEN heterosexual >= 0.5 AND NOT (lower(heterosexual::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_heterosexual,
       max(CASE WHEN hindu >= 0.5 AND NOT (lower(hindu::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_hindu,
       max(CASE WHEN homosexual_gay_or_lesbian >= 0.5 AND NOT (lower(homosexual_gay_or_lesbian::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_homosexual_gay_or_lesbian,
       max(CASE WHEN intellectual_or_learning_disability >= 0.5 AND NOT (lower(intellectual_or_learning_disability::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_intellectual_or_learning_disability,
       max(CASE WHEN jewish >= 0.5 AND NOT (lower(jewish::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_jewish,
       max(CASE WHEN latino >= 0.5 AND NOT (lower(latino::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_latino,
       max(CASE WHEN male >= 0.5 AND NOT (lower(male::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_male,
       max(CASE WHEN muslim >= 0.5 AND NOT (lower(muslim::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_muslim,
       max(CASE WHEN other_disability >= 0.5 AND NOT (lower(other_disability::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_other_disability,
       max(CASE WHEN other_gender >= 0.5 AND NOT (lower(other_gender::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_other_gender,
       max(CASE WHEN other_race_or_ethnicity >= 0.5 AND NOT (lower(other_race_or_ethnicity::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_other_race_or_ethnicity,
       max(CASE WHEN other_religion >= 0.5 AND NOT (lower(other_religion::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_other_religion,
       max(CASE WHEN other_sexual_orientation >= 0.5 AND NOT (lower(other_sexual_orientation::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_other_sexual_orientation,
       max(CASE WHEN physical_disability >= 0.5 AND NOT (lower(physical_disability::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_physical_disability,
       max(CASE WHEN psychiatric_or_mental_illness >= 0.5 AND NOT (lower(psychiatric_or_mental_illness::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_psychiatric_or_mental_illness,
       max(CASE WHEN transgender >= 0.5 AND NOT (lower(transgender::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_transgender,
       max(CASE WHEN white >= 0.5 AND NOT (lower(white::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS m_white
FROM top GROUP BY id),
r AS (
SELECT 'asian' AS identity, sum(m_asian) AS n_mentioned, sum(m_asian * toxic) AS n_toxic FROM c
UNION ALL SELECT 'atheist' AS identity, sum(m_atheist) AS n_mentioned, sum(m_atheist * toxic) AS n_toxic FROM c
UNION ALL SELECT 'bisexual' AS identity, sum(m_bisexual) AS n_mentioned, sum(m_bisexual * toxic) AS n_toxic FROM c
UNION ALL SELECT 'black' AS identity, sum(m_black) AS n_mentioned, sum(m_black * toxic) AS n_toxic FROM c
UNION ALL SELECT 'buddhist' AS identity, sum(m_buddhist) AS n_mentioned, sum(m_buddhist * toxic) AS n_toxic FROM c
UNION ALL SELECT 'christian' AS identity, sum(m_christian) AS n_mentioned, sum(m_christian * toxic) AS n_toxic FROM c
UNION ALL SELECT 'female' AS identity, sum(m_female) AS n_mentioned, sum(m_female * toxic) AS n_toxic FROM c
UNION ALL SELECT 'heterosexual' AS identity, sum(m_heterosexual) AS n_mentioned, sum(m_heterosexual * toxic) AS n_toxic FROM c
UNION ALL SELECT 'hindu' AS identity, sum(m_hindu) AS n_mentioned, sum(m_hindu * toxic) AS n_toxic FROM c
UNION ALL SELECT 'homosexual_gay_or_lesbian' AS identity, sum(m_homosexual_gay_or_lesbian) AS n_mentioned, sum(m_homosexual_gay_or_lesbian * toxic) AS n_toxic FROM c
UNION ALL SELECT 'intellectual_or_learning_disability' AS identity, sum(m_intellectual_or_learning_disability) AS n_mentioned, sum(m_intellectual_or_learning_disability * toxic) AS n_toxic FROM c
UNION ALL SELECT 'jewish' AS identity, sum(m_jewish) AS n_mentioned, sum(m_jewish * toxic) AS n_toxic FROM c
UNION ALL SELECT 'latino' AS identity, sum(m_latino) AS n_mentioned, sum(m_latino * toxic) AS n_toxic FROM c
UNION ALL SELECT 'male' AS identity, sum(m_male) AS n_mentioned, sum(m_male * toxic) AS n_toxic FROM c
UNION ALL SELECT 'muslim' AS identity, sum(m_muslim) AS n_mentioned, sum(m_muslim * toxic) AS n_toxic FROM c
UNION ALL SELECT 'other_disability' AS identity, sum(m_other_disability) AS n_mentioned, sum(m_other_disability * toxic) AS n_toxic FROM c
UNION ALL SELECT 'other_gender' AS identity, sum(m_other_gender) AS n_mentioned, sum(m_other_gender * toxic) AS n_toxic FROM c
UNION ALL SELECT 'other_race_or_ethnicity' AS identity, sum(m_other_race_or_ethnicity) AS n_mentioned, sum(m_other_race_or_ethnicity * toxic) AS n_toxic FROM c
UNION ALL SELECT 'other_religion' AS identity, sum(m_other_religion) AS n_mentioned, sum(m_other_religion * toxic) AS n_toxic FROM c
UNION ALL SELECT 'other_sexual_orientation' AS identity, sum(m_other_sexual_orientation) AS n_mentioned, sum(m_other_sexual_orientation * toxic) AS n_toxic FROM c
UNION ALL SELECT 'physical_disability' AS identity, sum(m_physical_disability) AS n_mentioned, sum(m_physical_disability * toxic) AS n_toxic FROM c
UNION ALL SELECT 'psychiatric_or_mental_illness' AS identity, sum(m_psychiatric_or_mental_illness) AS n_mentioned, sum(m_psychiatric_or_mental_illness * toxic) AS n_toxic FROM c
UNION ALL SELECT 'transgender' AS identity, sum(m_transgender) AS n_mentioned, sum(m_transgender * toxic) AS n_toxic FROM c
UNION ALL SELECT 'white' AS identity, sum(m_white) AS n_mentioned, sum(m_white * toxic) AS n_toxic FROM c)
SELECT identity, n_mentioned, n_toxic, CASE WHEN n_mentioned > 0 THEN n_toxic / n_mentioned END AS toxic_share FROM r
