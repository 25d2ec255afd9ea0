-- uses: request_values
SELECT request_id, table_name, '*' AS column_name, 'unreadable_payload' AS rule
FROM requests
WHERE change_kind IN ('INSERT', 'UPDATE') AND sent IS NULL
UNION ALL
SELECT request_id, table_name, column_name,
    if(json_valid(text) AND NOT regexp_matches(text, ',\s*[\]}]'), 'not_id_list', 'invalid_json')
FROM request_values
WHERE kind = 'id_list' AND text IS NOT NULL AND value IS NULL
