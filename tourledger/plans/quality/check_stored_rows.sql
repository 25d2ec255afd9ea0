-- uses: stored_values, stored_keys
WITH checked AS (
    SELECT v.*, [
        CASE
            WHEN text IS NULL THEN if(required, 'required', NULL)
            WHEN length(text) > max_length THEN 'length'
            WHEN len(listed) > 0 AND NOT list_contains([lower(x) FOR x IN listed], lower(text))
                THEN 'value_list'
        END,
        if(parent_table IS NOT NULL AND text IS NOT NULL AND k.id IS NULL, 'orphaned', NULL),
        if(
            v.column_name IN ('email', 'invoice_number') AND record_id > min(record_id)
                OVER (PARTITION BY v.column_name, strip_accents(lower(text))),
            'duplicate', NULL
        )
    ] AS rules
    FROM stored_values v
    LEFT JOIN stored_keys k ON k.table_name = parent_table AND k.id::VARCHAR = text
)
SELECT * FROM (
    SELECT table_name, booking_type, record_id, column_name, unnest(rules) AS rule FROM checked
    UNION ALL
    SELECT table_name, booking_type, record_id, column_name, 'duplicate' FROM stored_values
    WHERE is_key
    GROUP BY ALL
    HAVING count(*) > 1
)
WHERE rule IS NOT NULL
