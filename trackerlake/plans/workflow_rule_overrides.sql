-- The winning workflow permission rule of each cell: lowest rank, then smallest rule.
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
role_links AS (SELECT DISTINCT id AS fid, unnest(role_ids) AS rid FROM custom_fields),
permission_rows AS (
  SELECT * FROM workflows
  WHERE lower(type) = 'workflowpermission' AND rule IS NOT NULL
    AND role_id IN (SELECT id FROM project_roles)
    AND tracker_id IN (SELECT id FROM trackers)
    AND old_status_id IN (SELECT id FROM issue_statuses)),
hits AS (
  SELECT w.role_id, w.tracker_id, w.old_status_id AS status_id, c.f_type, c.f_id, w.rule
  FROM permission_rows AS w JOIN catalog AS c ON c.f_type = 'standard' AND lower(w.field_name) = lower(c.f_name)
  UNION ALL
  SELECT w.role_id, w.tracker_id, w.old_status_id, c.f_type, c.f_id, w.rule
  FROM permission_rows AS w JOIN catalog AS c
    ON c.f_type = 'custom' AND regexp_full_match(trim(w.field_name, ' '), '[+-]?[0-9]+')
   AND TRY_CAST(trim(w.field_name, ' ') AS BIGINT) = c.f_id),
ranked AS (
  SELECT *, CASE lower(rule) WHEN 'disabled' THEN 0 WHEN 'hidden' THEN 1 WHEN 'readonly' THEN 2
                             WHEN 'required' THEN 3 ELSE 4 END AS rank
  FROM hits)
SELECT role_id, tracker_id, status_id, f_type, f_id, rule, rank AS rule_precedence
FROM ranked
QUALIFY row_number() OVER (PARTITION BY role_id, tracker_id, status_id, f_type, f_id ORDER BY rank, rule) = 1
