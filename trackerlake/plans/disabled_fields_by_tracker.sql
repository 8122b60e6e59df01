-- Fields a tracker switches off: standard fields by bit, custom fields without a link.
WITH standard_fields(id, name, is_required, position, disable_bit) AS (VALUES
  (1, 'project_id', 1, 1, 0), (2, 'tracker_id', 1, 2, 0), (3, 'subject', 1, 3, 0),
  (4, 'description', 0, 4, 0), (5, 'priority_id', 1, 5, 0), (6, 'is_private', 1, 6, 0),
  (7, 'assigned_to_id', 0, 7, 1), (8, 'category_id', 0, 8, 2), (9, 'fixed_version_id', 0, 9, 4),
  (10, 'parent_issue_id', 0, 10, 8), (11, 'start_date', 0, 11, 16), (12, 'due_date', 0, 12, 32),
  (13, 'estimated_hours', 0, 13, 64), (14, 'done_ratio', 0, 14, 128)),
catalog AS (
  SELECT 'standard' AS f_type, CAST(id AS BIGINT) AS f_id, name AS f_name, CAST(position AS INTEGER) AS f_pos,
         CAST(is_required AS INTEGER) AS is_required, NULL AS visible, disable_bit
  FROM standard_fields
  UNION ALL
  SELECT 'custom', id, name, CAST(position + 20 AS INTEGER), is_required, visible, NULL
  FROM custom_fields WHERE lower(type) = 'issuecustomfield'),
tracker_links AS (SELECT DISTINCT id AS fid, unnest(tracker_ids) AS tid FROM custom_fields),
role_links AS (SELECT DISTINCT id AS fid, unnest(role_ids) AS rid FROM custom_fields)
SELECT t.id AS tracker_id, f.f_type, f.f_id
FROM trackers AS t CROSS JOIN catalog AS f
WHERE (f.f_type = 'standard' AND (t.fields_bits & f.disable_bit) <> 0)
   OR (f.f_type = 'custom' AND NOT EXISTS (
         SELECT 1 FROM tracker_links AS l WHERE l.fid = f.f_id AND l.tid = t.id))
