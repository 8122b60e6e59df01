-- Login, or last name when the login is empty.
SELECT id, CASE WHEN login = '' THEN lastname ELSE login END AS display_name
FROM users
