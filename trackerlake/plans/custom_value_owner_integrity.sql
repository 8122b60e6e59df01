-- Custom value rows per stored type, and those whose owner has no row in its table.
WITH current_issues AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1),
v AS (SELECT DISTINCT id, customized_type, customized_id FROM custom_values),
owners AS (
  SELECT DISTINCT 'issue' AS t, id FROM current_issues
  UNION ALL SELECT DISTINCT 'project', id FROM projects
  UNION ALL SELECT DISTINCT 'version', id FROM versions
  UNION ALL SELECT DISTINCT 'principal', id FROM users)
SELECT v.customized_type,
       CASE lower(v.customized_type) WHEN 'issue' THEN 'issues' WHEN 'project' THEN 'projects'
            WHEN 'version' THEN 'versions' WHEN 'principal' THEN 'users' END AS owner_table,
       count(*) AS value_rows,
       count(CASE WHEN lower(v.customized_type) IN ('issue', 'project', 'version', 'principal')
                   AND o.id IS NULL THEN 1 END) AS dangling_rows
FROM v LEFT JOIN owners AS o ON o.t = lower(v.customized_type) AND o.id = v.customized_id
GROUP BY v.customized_type, owner_table
