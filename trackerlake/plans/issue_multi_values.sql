-- Values of multi-valued issue fields as arrays in code-point order; copies of an id count once.
SELECT customized_id, custom_field_id,
       coalesce(list(value ORDER BY value) FILTER (WHERE value IS NOT NULL), []) AS "values"
FROM (SELECT DISTINCT * FROM custom_values) AS v
WHERE lower(customized_type) = 'issue'
  AND custom_field_id IN (SELECT id FROM custom_fields
                          WHERE lower(type) = 'issuecustomfield' AND multiple = 1)
GROUP BY customized_id, custom_field_id
