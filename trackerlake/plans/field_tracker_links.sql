-- Distinct field to tracker links listed in the catalog.
SELECT DISTINCT custom_field_id, tracker_id
FROM (SELECT id AS custom_field_id, unnest(tracker_ids) AS tracker_id FROM custom_fields) AS l
WHERE tracker_id IS NOT NULL
