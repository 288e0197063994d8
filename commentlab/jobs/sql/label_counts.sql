WITH l AS (@labelled_valid_comments@)
SELECT 'target' AS label_kind, target_label::VARCHAR AS class, count(*) AS n FROM l GROUP BY ALL
UNION ALL SELECT 'type', toxicity_type, count(*) FROM l GROUP BY ALL
UNION ALL SELECT 'topic', toxicity_topic, count(*) FROM l GROUP BY ALL
