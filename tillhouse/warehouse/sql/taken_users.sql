-- needs: checked_users
-- Going through text rounds from the double's shortest decimal form.
SELECT * REPLACE (TRY_CAST(lifetime_value::VARCHAR AS DECIMAL(10, 2)) AS lifetime_value)
FROM checked_users
WHERE errors = '' AND TRY_CAST(lifetime_value::VARCHAR AS DECIMAL(10, 2)) IS NOT NULL
