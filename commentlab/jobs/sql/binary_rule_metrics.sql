WITH c AS (@binary_rule_cells@),
k AS (SELECT label AS cls FROM c UNION SELECT prediction FROM c),
m AS (SELECT k.cls,
             (SELECT sum(n) FROM c WHERE label = k.cls) AS support,
             (SELECT sum(n) FROM c WHERE prediction = k.cls) AS predicted,
             (SELECT sum(n) FROM c WHERE label = k.cls AND prediction = k.cls) AS correct FROM k),
f AS (SELECT *, CASE WHEN predicted > 0 THEN correct / predicted ELSE 0 END AS p,
                CASE WHEN support > 0 THEN correct / support ELSE 0 END AS r FROM m)
SELECT sum(support) AS n, sum(correct) / sum(support) AS accuracy,
       sum(support * p) / sum(support) AS weighted_precision,
       sum(support * r) / sum(support) AS weighted_recall,
       sum(support * CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END) / sum(support) AS weighted_f1
FROM f
