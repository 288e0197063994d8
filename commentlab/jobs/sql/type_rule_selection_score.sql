SELECT sum(support * f1) / sum(support) AS weighted_f1 FROM (@type_rule_class_metrics@)
