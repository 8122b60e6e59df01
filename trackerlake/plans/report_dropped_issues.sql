-- Current issues the issue report leaves out, with a flag per reason.
WITH current_issues AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1),
flags AS (
  SELECT i.id,
         i.id NOT IN (SELECT customized_id FROM custom_values WHERE lower(customized_type) = 'issue') AS no_custom_values,
         i.tracker_id NOT IN (SELECT id FROM trackers) AS no_tracker,
         i.project_id NOT IN (SELECT id FROM projects) AS no_project,
         i.status_id NOT IN (SELECT id FROM issue_statuses) AS no_status,
         i.priority_id NOT IN (SELECT id FROM enumerations) AS no_priority,
         i.author_id NOT IN (SELECT id FROM users) AS no_author
  FROM current_issues AS i)
SELECT * FROM flags
WHERE no_custom_values OR no_tracker OR no_project OR no_status OR no_priority OR no_author
