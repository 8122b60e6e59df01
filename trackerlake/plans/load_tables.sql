-- Row count, NULL and repeated first-column keys, and repeated rows of each source table.
SELECT 'issues' AS table_name, count(*) AS row_count,
       count(*) - count(id) AS null_keys,
       count(*) - count(DISTINCT id) - (count(*) - count(id)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM issues) AS d) AS repeated_rows
FROM issues
UNION ALL
SELECT 'custom_values' AS table_name, count(*) AS row_count,
       count(*) - count(id) AS null_keys,
       count(*) - count(DISTINCT id) - (count(*) - count(id)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM custom_values) AS d) AS repeated_rows
FROM custom_values
UNION ALL
SELECT 'projects' AS table_name, count(*) AS row_count,
       count(*) - count(id) AS null_keys,
       count(*) - count(DISTINCT id) - (count(*) - count(id)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM projects) AS d) AS repeated_rows
FROM projects
UNION ALL
SELECT 'users' AS table_name, count(*) AS row_count,
       count(*) - count(id) AS null_keys,
       count(*) - count(DISTINCT id) - (count(*) - count(id)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM users) AS d) AS repeated_rows
FROM users
UNION ALL
SELECT 'versions' AS table_name, count(*) AS row_count,
       count(*) - count(id) AS null_keys,
       count(*) - count(DISTINCT id) - (count(*) - count(id)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM versions) AS d) AS repeated_rows
FROM versions
UNION ALL
SELECT 'issue_categories' AS table_name, count(*) AS row_count,
       count(*) - count(id) AS null_keys,
       count(*) - count(DISTINCT id) - (count(*) - count(id)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM issue_categories) AS d) AS repeated_rows
FROM issue_categories
UNION ALL
SELECT 'trackers' AS table_name, count(*) AS row_count,
       count(*) - count(id) AS null_keys,
       count(*) - count(DISTINCT id) - (count(*) - count(id)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trackers) AS d) AS repeated_rows
FROM trackers
UNION ALL
SELECT 'issue_statuses' AS table_name, count(*) AS row_count,
       count(*) - count(id) AS null_keys,
       count(*) - count(DISTINCT id) - (count(*) - count(id)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM issue_statuses) AS d) AS repeated_rows
FROM issue_statuses
UNION ALL
SELECT 'project_roles' AS table_name, count(*) AS row_count,
       count(*) - count(id) AS null_keys,
       count(*) - count(DISTINCT id) - (count(*) - count(id)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM project_roles) AS d) AS repeated_rows
FROM project_roles
UNION ALL
SELECT 'enumerations' AS table_name, count(*) AS row_count,
       count(*) - count(id) AS null_keys,
       count(*) - count(DISTINCT id) - (count(*) - count(id)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM enumerations) AS d) AS repeated_rows
FROM enumerations
UNION ALL
SELECT 'custom_fields' AS table_name, count(*) AS row_count,
       count(*) - count(id) AS null_keys,
       count(*) - count(DISTINCT id) - (count(*) - count(id)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM custom_fields) AS d) AS repeated_rows
FROM custom_fields
UNION ALL
SELECT 'workflows' AS table_name, count(*) AS row_count,
       count(*) - count(id) AS null_keys,
       count(*) - count(DISTINCT id) - (count(*) - count(id)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM workflows) AS d) AS repeated_rows
FROM workflows
