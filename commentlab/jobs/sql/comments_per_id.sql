WITH v AS (SELECT * FROM comment_rows WHERE comment_text IS NOT NULL AND target IS NOT NULL AND id >= 0),
m AS (SELECT id, max(toxicity_annotator_count) AS mt FROM v GROUP BY id),
top AS (SELECT v.* FROM v JOIN m ON v.id = m.id AND v.toxicity_annotator_count = m.mt),
bt AS (SELECT id, max(target) AS best_target FROM top WHERE NOT (lower(target::VARCHAR) IN ('nan', '-nan')) GROUP BY id),
c AS (SELECT id,
             max(CASE WHEN target >= 0.5 OR (lower(target::VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS toxic,
             min(publication_id) AS publication_id,
             min(article_id) AS article_id
      FROM top GROUP BY id)
SELECT c.*, bt.best_target FROM c LEFT JOIN bt USING (id)
