-- Current issues lacking a value for a custom field some non-admin role must fill in,
-- stated over the permission matrix.
, current_issues AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1),
required AS (
  SELECT t_id, s_id, f_id, count(DISTINCT r_id) AS requiring_roles
  FROM matrix
  WHERE lower(rule) = 'required' AND f_type = 'custom' AND r_name IS NOT NULL AND lower(r_name) <> 'admin'
  GROUP BY t_id, s_id, f_id),
filled AS (
  SELECT customized_id, custom_field_id
  FROM (SELECT DISTINCT * FROM custom_values) AS v
  WHERE lower(customized_type) = 'issue'
  GROUP BY customized_type, customized_id, custom_field_id
  HAVING trim(string_agg(value, ',' ORDER BY value), ' ') <> '')
SELECT i.id AS issue_id, r.f_id AS custom_field_id, r.requiring_roles
FROM current_issues AS i JOIN required AS r ON r.t_id = i.tracker_id AND r.s_id = i.status_id
WHERE NOT EXISTS (SELECT 1 FROM filled AS f WHERE f.customized_id = i.id AND f.custom_field_id = r.f_id)
