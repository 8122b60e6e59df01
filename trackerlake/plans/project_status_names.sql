-- Project status codes and their names.
SELECT id, status,
       CASE status WHEN 1 THEN 'active' WHEN 5 THEN 'closed' WHEN 9 THEN 'archived' END AS status_name
FROM projects
