-- Standard fields and issue custom fields with sortable labels.
WITH standard_fields(id, name, is_required, position, disable_bit) AS (VALUES
  (1, 'project_id', 1, 1, 0), (2, 'tracker_id', 1, 2, 0), (3, 'subject', 1, 3, 0),
  (4, 'description', 0, 4, 0), (5, 'priority_id', 1, 5, 0), (6, 'is_private', 1, 6, 0),
  (7, 'assigned_to_id', 0, 7, 1), (8, 'category_id', 0, 8, 2), (9, 'fixed_version_id', 0, 9, 4),
  (10, 'parent_issue_id', 0, 10, 8), (11, 'start_date', 0, 11, 16), (12, 'due_date', 0, 12, 32),
  (13, 'estimated_hours', 0, 13, 64), (14, 'done_ratio', 0, 14, 128)),
catalog AS (
  SELECT 'standard' AS f_type, CAST(id AS BIGINT) AS f_id, name AS f_name, CAST(position AS INTEGER) AS f_pos,
         CAST(is_required AS INTEGER) AS is_required
  FROM standard_fields
  UNION ALL
  SELECT 'custom', id, name, CAST(position + 20 AS INTEGER), is_required
  FROM custom_fields WHERE lower(type) = 'issuecustomfield')
SELECT f_type, f_id, f_name, f_pos, is_required,
       concat_ws(':', lpad(CAST(f_pos AS VARCHAR), 2, '0'), lpad(CAST(f_id AS VARCHAR), 2, '0'), f_name) AS field
FROM catalog
