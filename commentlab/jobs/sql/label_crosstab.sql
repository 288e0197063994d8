SELECT target_label, toxicity_type, toxicity_topic, count(*) AS n
FROM (@labelled_valid_comments@)
GROUP BY ALL
