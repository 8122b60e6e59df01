-- Project nested-set bounds from the parent links; unreachable projects keep their values.
WITH RECURSIVE walk(id, path) AS (
  SELECT id, [id] FROM projects WHERE parent_id IS NULL
  UNION ALL
  SELECT c.id, list_append(w.path, c.id) FROM projects AS c JOIN walk AS w ON c.parent_id = w.id),
sizes AS (SELECT a AS id, count(*) AS size FROM (SELECT unnest(path) AS a FROM walk) AS u GROUP BY a),
bounds AS (
  SELECT w.id, 2 * row_number() OVER (ORDER BY w.path) - len(w.path) AS lft, s.size
  FROM walk AS w JOIN sizes AS s ON s.id = w.id)
SELECT p.* REPLACE (
         CASE WHEN b.id IS NULL THEN p.lft ELSE b.lft END AS lft,
         CASE WHEN b.id IS NULL THEN p.rgt ELSE b.lft + 2 * b.size - 1 END AS rgt)
FROM projects AS p LEFT JOIN bounds AS b ON b.id = p.id
