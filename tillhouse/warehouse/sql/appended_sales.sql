-- needs: unloaded_lines
SELECT * EXCLUDE (missing_date, missing_user, missing_product)
FROM unloaded_lines
WHERE NOT (missing_date OR missing_user OR missing_product)
