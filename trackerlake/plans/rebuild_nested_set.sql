-- Nested-set bounds of one depth-first walk (roots and children by id, one counter):
-- with rank the position of a node's path in sorted order, lft = 2 * rank - len(path)
-- and rgt = lft + 2 * subtree size - 1. Unreachable issues keep their values.
WITH RECURSIVE current_issues AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1),
walk(id, root_id, path) AS (
  SELECT id, id, [id] FROM current_issues WHERE parent_id IS NULL
  UNION ALL
  SELECT c.id, w.root_id, list_append(w.path, c.id)
  FROM current_issues AS c JOIN walk AS w ON c.parent_id = w.id),
sizes AS (SELECT a AS id, count(*) AS size FROM (SELECT unnest(path) AS a FROM walk) AS u GROUP BY a),
bounds AS (
  SELECT w.id, w.root_id, 2 * row_number() OVER (ORDER BY w.path) - len(w.path) AS lft, s.size
  FROM walk AS w JOIN sizes AS s ON s.id = w.id)
SELECT i.* REPLACE (
         coalesce(b.root_id, i.root_id) AS root_id,
         CASE WHEN b.id IS NULL THEN i.lft ELSE b.lft END AS lft,
         CASE WHEN b.id IS NULL THEN i.rgt ELSE b.lft + 2 * b.size - 1 END AS rgt)
FROM current_issues AS i LEFT JOIN bounds AS b ON b.id = i.id
