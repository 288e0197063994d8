WITH d AS (SELECT DISTINCT * FROM comment_rows WHERE id >= 0),
m AS (SELECT id, max(toxicity_annotator_count) AS mt FROM d GROUP BY id),
top AS (SELECT d.* FROM d JOIN m ON d.id = m.id AND d.toxicity_annotator_count = m.mt),
base AS (SELECT * FROM top WHERE id IN (SELECT id FROM top GROUP BY id HAVING count(*) = 1)),
after AS (SELECT * FROM (@merged_comments@) WHERE last_revised_at IS NOT NULL)
SELECT CASE WHEN b.target < 0.5 THEN 0 ELSE 1 END AS old_label,
       CASE WHEN a.target < 0.5 THEN 0 ELSE 1 END AS new_label, count(*) AS n
FROM base b JOIN after a USING (id)
WHERE b.target IS NOT NULL AND a.target IS NOT NULL
GROUP BY ALL
