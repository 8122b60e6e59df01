-- Values of one (type, owner, field) joined in code-point order; copies of an id count once.
SELECT customized_type, customized_id, custom_field_id,
       string_agg(value, ',' ORDER BY value) AS value,
       CAST(count(value) AS INTEGER) AS value_count
FROM (SELECT DISTINCT * FROM custom_values) AS v
GROUP BY customized_type, customized_id, custom_field_id
