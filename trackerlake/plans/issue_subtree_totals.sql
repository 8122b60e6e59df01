-- Descendants, subtree hours and open descendants of every reachable issue.
WITH RECURSIVE current_issues AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1),
walk(id) AS (
  SELECT id FROM current_issues WHERE parent_id IS NULL
  UNION ALL
  SELECT c.id FROM current_issues AS c JOIN walk AS w ON c.parent_id = w.id),
pairs(ancestor, id) AS (
  SELECT id, id FROM walk
  UNION ALL
  SELECT p.ancestor, c.id FROM current_issues AS c JOIN pairs AS p ON c.parent_id = p.id)
SELECT p.ancestor AS id, count(*) - 1 AS descendants, sum(i.estimated_hours) AS subtree_hours,
       CAST(count(CASE WHEN p.id <> p.ancestor AND s.is_closed = 0 THEN 1 END) AS BIGINT) AS open_descendants
FROM pairs AS p JOIN current_issues AS i ON i.id = p.id
LEFT JOIN issue_statuses AS s ON s.id = i.status_id
GROUP BY p.ancestor
