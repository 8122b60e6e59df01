-- Clean identifier of every field name: dirty names get the id appended, then
-- every character outside [A-Za-z0-9_] becomes '_', and a leading digit gets '_'.
SELECT field_id, name,
       CASE WHEN regexp_matches(cleaned, '^[0-9]') THEN '_' || cleaned ELSE cleaned END AS clean_name
FROM (
  SELECT id AS field_id, name,
         regexp_replace(
           CASE WHEN name = '' OR regexp_matches(name, '[^A-Za-z0-9_ ]') THEN name || CAST(id AS VARCHAR)
                ELSE name END,
           '[^A-Za-z0-9_]', '_', 'g') AS cleaned
  FROM custom_fields) AS f
