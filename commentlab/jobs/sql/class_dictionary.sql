WITH l AS (@labelled_valid_comments@),
c AS (
  SELECT 'target' AS label_kind, target_label::VARCHAR AS class, count(*) AS n FROM l GROUP BY ALL
  UNION ALL SELECT 'type', toxicity_type, count(*) FROM l GROUP BY ALL
  UNION ALL SELECT 'topic', toxicity_topic, count(*) FROM l GROUP BY ALL)
SELECT label_kind, class, n,
       (row_number() OVER (PARTITION BY label_kind ORDER BY n DESC, class) - 1)::DOUBLE AS label_index
FROM c
