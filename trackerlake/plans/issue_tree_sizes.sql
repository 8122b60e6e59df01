-- Nodes and depth of each issue tree, walking down from the roots.
WITH RECURSIVE current_issues AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1),
walk(id, root_id, depth) AS (
  SELECT id, id, 0 FROM current_issues WHERE parent_id IS NULL
  UNION ALL
  SELECT c.id, w.root_id, w.depth + 1 FROM current_issues AS c JOIN walk AS w ON c.parent_id = w.id)
SELECT root_id, count(*) AS nodes, CAST(max(depth) AS INTEGER) AS depth
FROM walk GROUP BY root_id
