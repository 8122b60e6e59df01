-- Current issues no root reaches: orphans hang below a missing parent, the rest sit on or below a cycle.
WITH RECURSIVE current_issues AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1),
walk(id, kind) AS (
  SELECT id, CASE WHEN parent_id IS NULL THEN 'root' ELSE 'orphan' END FROM current_issues
  WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM current_issues)
  UNION ALL
  SELECT c.id, w.kind FROM current_issues AS c JOIN walk AS w ON c.parent_id = w.id)
SELECT i.id, i.parent_id, coalesce(w.kind, 'cycle') AS reason
FROM current_issues AS i LEFT JOIN walk AS w ON w.id = i.id
WHERE w.kind IS NULL OR w.kind = 'orphan'
