-- Issues whose stored (root_id, lft, rgt) differ from the rebuilt ones, NULL counting as a value.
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
SELECT i.id, i.root_id AS stored_root_id, i.lft AS stored_lft, i.rgt AS stored_rgt,
       b.root_id, b.lft, b.lft + 2 * b.size - 1 AS rgt
FROM current_issues AS i JOIN bounds AS b ON b.id = i.id
WHERE i.root_id IS DISTINCT FROM b.root_id OR i.lft IS DISTINCT FROM b.lft
   OR i.rgt IS DISTINCT FROM b.lft + 2 * b.size - 1
