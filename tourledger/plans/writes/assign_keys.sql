-- uses: requests, stored_keys, column_rules
WITH inserts AS (
    SELECT * FROM requests
    WHERE change_kind = 'INSERT'
        AND table_name IN (SELECT target FROM column_rules WHERE takes_requests)
), highest AS (
    SELECT table_name, greatest(0, max(id)) AS last_key
    FROM (SELECT table_name, id FROM stored_keys UNION ALL SELECT table_name, record_id
        FROM inserts)
    GROUP BY ALL
)
SELECT request_id, table_name,
    coalesce(record_id, last_key + row_number() OVER in_order) AS assigned_key,
    record_id IS NULL AS is_new
FROM inserts
JOIN highest USING (table_name)
WINDOW in_order AS (PARTITION BY table_name, record_id ORDER BY requested_at, request_id)
