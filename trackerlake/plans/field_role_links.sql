-- Distinct field to role links listed in the catalog.
SELECT DISTINCT custom_field_id, role_id
FROM (SELECT id AS custom_field_id, unnest(role_ids) AS role_id FROM custom_fields) AS l
WHERE role_id IS NOT NULL
