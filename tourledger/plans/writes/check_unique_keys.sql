-- uses: request_values
WITH claims AS (
    SELECT request_id, table_name, column_name, record_id::VARCHAR AS claimed
    FROM requests
    JOIN column_rules ON target = table_name AND is_key
    WHERE change_kind = 'INSERT'
        AND table_name IN (SELECT target FROM column_rules WHERE takes_requests)
    UNION ALL
    SELECT request_id, table_name, column_name, strip_accents(lower(text))
    FROM request_values
    WHERE change_kind = 'INSERT' AND column_name IN ('email', 'invoice_number')
), held AS (
    SELECT column_name, id::VARCHAR AS claimed FROM stored_keys
    UNION ALL SELECT 'email', strip_accents(lower(email)) FROM app_users
    UNION ALL SELECT 'invoice_number', strip_accents(lower(invoice_number)) FROM invoices
)
SELECT request_id, table_name, column_name, coalesce(holders, 0) AS stored_rows,
    count(*) OVER (PARTITION BY column_name, claimed) - 1 AS other_requests
FROM claims
LEFT JOIN (SELECT *, count(*) AS holders FROM held GROUP BY ALL) USING (column_name, claimed)
WHERE claimed IS NOT NULL
QUALIFY stored_rows + other_requests > 0
