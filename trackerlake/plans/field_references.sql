-- Ids held by single-valued {format} fields, with the referenced {what}; NULL if none has that id.
WITH joined AS (
  SELECT customized_type, customized_id, custom_field_id, string_agg(value, ',' ORDER BY value) AS raw_value
  FROM (SELECT DISTINCT * FROM custom_values) AS v
  GROUP BY customized_type, customized_id, custom_field_id),
fields AS (
  SELECT id,
         CASE lower(type) WHEN 'issuecustomfield' THEN 'issues' WHEN 'projectcustomfield' THEN 'projects'
              WHEN 'versioncustomfield' THEN 'versions' WHEN 'usercustomfield' THEN 'users'
              WHEN 'groupcustomfield' THEN 'users' END AS entity,
         CASE lower(type) WHEN 'issuecustomfield' THEN 'issue' WHEN 'projectcustomfield' THEN 'project'
              WHEN 'versioncustomfield' THEN 'version' ELSE 'principal' END AS owner_type
  FROM custom_fields
  WHERE field_format = '{format}' AND coalesce(multiple, 0) <> 1
    AND lower(type) IN ('issuecustomfield', 'projectcustomfield', 'versioncustomfield',
                        'usercustomfield', 'groupcustomfield')),
refs AS (
  SELECT f.entity, j.customized_id, j.custom_field_id,
         CASE WHEN regexp_full_match(trim(j.raw_value, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(j.raw_value, ' ') AS BIGINT) END AS ref
  FROM joined AS j JOIN fields AS f ON f.id = j.custom_field_id AND lower(j.customized_type) = f.owner_type)
SELECT r.entity, r.customized_id, r.custom_field_id, r.ref AS {id_col}, {name_expr} AS {name_col}
FROM refs AS r LEFT JOIN {table} AS t ON t.id = r.ref
WHERE r.ref IS NOT NULL
