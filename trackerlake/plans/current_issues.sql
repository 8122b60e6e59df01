-- Newest version of every issue id.
SELECT *
FROM issues
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
