-- Open current issues per assignee that is a users row.
WITH current_issues AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1)
SELECT u.id AS user_id, CASE WHEN u.login = '' THEN u.lastname ELSE u.login END AS display_name,
       u.type, count(*) AS open_issues, min(i.created_on) AS oldest_created_on
FROM current_issues AS i
JOIN issue_statuses AS s ON s.id = i.status_id AND s.is_closed = 0
JOIN users AS u ON u.id = i.assigned_to_id
GROUP BY u.id, u.login, u.lastname, u.type
