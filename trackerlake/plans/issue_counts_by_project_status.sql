-- Current issues and estimated hours per known project and status.
WITH current_issues AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1)
SELECT i.project_id, i.status_id, p.name AS project, s.name AS status, s.is_closed,
       count(*) AS issues, sum(i.estimated_hours) AS estimated_hours
FROM current_issues AS i
JOIN projects AS p ON p.id = i.project_id
JOIN issue_statuses AS s ON s.id = i.status_id
GROUP BY i.project_id, i.status_id, p.name, s.name, s.is_closed
