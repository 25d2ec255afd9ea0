-- uses: request_values
SELECT request_id, table_name, column_name, text AS given_value,
    if(value IS NULL, 'violation', 'respelled') AS outcome, value AS stored_value
FROM request_values
WHERE len(listed) > 0 AND NOT list_contains(listed, text)
