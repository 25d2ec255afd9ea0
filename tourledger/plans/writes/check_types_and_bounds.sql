-- uses: request_values
SELECT request_id, table_name, column_name, rule, length(text)::INT AS value_length
FROM request_values
WHERE rule IN ('length', 'type', 'range')
