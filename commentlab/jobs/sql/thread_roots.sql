WITH RECURSIVE nodes AS (
  SELECT id, min(parent_id) AS parent_id FROM comment_rows WHERE id >= 0 GROUP BY id),
lim AS (SELECT count(*) AS n FROM nodes),
walk(start, cur, depth) AS (
  SELECT id, id, 0 FROM nodes
  UNION ALL
  SELECT w.start, n.parent_id, w.depth + 1
  FROM walk w JOIN nodes n ON n.id = w.cur
  JOIN nodes p ON p.id = n.parent_id
  WHERE w.depth <= (SELECT n FROM lim)),
ends AS (SELECT start, max(depth) AS depth, arg_max(cur, depth) AS root FROM walk GROUP BY start)
SELECT start AS id,
       CASE WHEN depth <= (SELECT n FROM lim) - 1 THEN root END AS root_id,
       CASE WHEN depth <= (SELECT n FROM lim) - 1 THEN depth END::INTEGER AS depth
FROM ends
