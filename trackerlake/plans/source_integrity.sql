-- Checked and dangling rows of every reference between the source tables.
WITH current_issues AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1),
cv AS (SELECT DISTINCT id, custom_field_id FROM custom_values),
refs AS (
  SELECT 'issues' AS child_table, 'tracker_id' AS child_column, 'trackers' AS parent_table, tracker_id AS v, tracker_id IN (SELECT id FROM trackers) AS ok FROM current_issues
  UNION ALL SELECT 'issues', 'project_id', 'projects', project_id, project_id IN (SELECT id FROM projects) FROM current_issues
  UNION ALL SELECT 'issues', 'category_id', 'issue_categories', category_id, category_id IN (SELECT id FROM issue_categories) FROM current_issues
  UNION ALL SELECT 'issues', 'status_id', 'issue_statuses', status_id, status_id IN (SELECT id FROM issue_statuses) FROM current_issues
  UNION ALL SELECT 'issues', 'assigned_to_id', 'users', assigned_to_id, assigned_to_id IN (SELECT id FROM users) FROM current_issues
  UNION ALL SELECT 'issues', 'priority_id', 'enumerations', priority_id, priority_id IN (SELECT id FROM enumerations) FROM current_issues
  UNION ALL SELECT 'issues', 'fixed_version_id', 'versions', fixed_version_id, fixed_version_id IN (SELECT id FROM versions) FROM current_issues
  UNION ALL SELECT 'issues', 'author_id', 'users', author_id, author_id IN (SELECT id FROM users) FROM current_issues
  UNION ALL SELECT 'issues', 'parent_id', 'issues', parent_id, parent_id IN (SELECT id FROM current_issues) FROM current_issues
  UNION ALL SELECT 'projects', 'parent_id', 'projects', parent_id, parent_id IN (SELECT id FROM projects) FROM projects
  UNION ALL SELECT 'versions', 'project_id', 'projects', project_id, project_id IN (SELECT id FROM projects) FROM versions
  UNION ALL SELECT 'issue_categories', 'project_id', 'projects', project_id, project_id IN (SELECT id FROM projects) FROM issue_categories
  UNION ALL SELECT 'issue_categories', 'assigned_to_id', 'users', assigned_to_id, assigned_to_id IN (SELECT id FROM users) FROM issue_categories
  UNION ALL SELECT 'custom_values', 'custom_field_id', 'custom_fields', custom_field_id, custom_field_id IN (SELECT id FROM custom_fields) FROM cv
  UNION ALL SELECT 'workflows', 'role_id', 'project_roles', role_id, role_id IN (SELECT id FROM project_roles) FROM workflows
  UNION ALL SELECT 'workflows', 'tracker_id', 'trackers', tracker_id, tracker_id IN (SELECT id FROM trackers) FROM workflows
  UNION ALL SELECT 'workflows', 'old_status_id', 'issue_statuses', old_status_id, old_status_id IN (SELECT id FROM issue_statuses) FROM workflows)
SELECT child_table, child_column, parent_table,
       count(v) AS checked_rows, count(CASE WHEN v IS NOT NULL AND NOT ok THEN 1 END) AS dangling_rows
FROM refs
GROUP BY child_table, child_column, parent_table
