-- Current issues holding a value for a custom field their tracker has no link to.
WITH current_issues AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1),
joined AS (
  SELECT customized_type, customized_id, custom_field_id, string_agg(value, ',' ORDER BY value) AS raw_value
  FROM (SELECT DISTINCT * FROM custom_values) AS v
  GROUP BY customized_type, customized_id, custom_field_id),
issue_fields AS (SELECT id FROM custom_fields WHERE lower(type) = 'issuecustomfield'),
tracker_links AS (SELECT DISTINCT id AS fid, unnest(tracker_ids) AS tid FROM custom_fields)
SELECT j.customized_id AS issue_id, i.tracker_id, j.custom_field_id, j.raw_value
FROM joined AS j
JOIN current_issues AS i ON i.id = j.customized_id
WHERE lower(j.customized_type) = 'issue' AND j.raw_value IS NOT NULL
  AND j.custom_field_id IN (SELECT id FROM issue_fields)
  AND i.tracker_id IN (SELECT id FROM trackers)
  AND NOT EXISTS (SELECT 1 FROM tracker_links AS l WHERE l.fid = j.custom_field_id AND l.tid = i.tracker_id)
