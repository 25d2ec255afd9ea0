-- uses: audit_values
WITH turns AS (
    SELECT log_id, table_name, record_id, changed_at, value AS status, true AS sets_status
    FROM audit_values
    WHERE side = 'new_values' AND change_kind IN ('INSERT', 'UPDATE')
        AND field_name = if(table_name = 'air_bookings', 'ticket_status', 'status')
    UNION ALL
    SELECT log_id, table_name, record_id, changed_at, NULL, false FROM audit_log
    WHERE change_kind = 'DELETE'
)
SELECT log_id, table_name, record_id, (sum(sets_status::INT) OVER history)::INT AS version_number,
    status, changed_at AS valid_from, lead(changed_at) OVER history AS valid_to
FROM turns
WHERE changed_at IS NOT NULL
WINDOW history AS (PARTITION BY table_name, record_id ORDER BY changed_at, log_id)
QUALIFY sets_status
