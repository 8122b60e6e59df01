-- Root, depth and path of ids from the root of every reachable current issue.
WITH RECURSIVE current_issues AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1),
walk(id, root_id, depth, path) AS (
  SELECT id, id, 0, [id] FROM current_issues WHERE parent_id IS NULL
  UNION ALL
  SELECT c.id, w.root_id, w.depth + 1, list_append(w.path, c.id)
  FROM current_issues AS c JOIN walk AS w ON c.parent_id = w.id)
SELECT id, root_id, CAST(depth AS INTEGER) AS depth, path FROM walk
