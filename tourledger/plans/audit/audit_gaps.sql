-- uses: audit_values
SELECT e.log_id, field_name, table_name, record_id, p.log_id AS previous_log_id,
    p.value AS logged_value, e.value AS found_value
FROM audit_values e
JOIN audit_values p USING (table_name, record_id, field_name)
WHERE e.side = 'old_values' AND p.side = 'new_values'
    AND (p.changed_at < e.changed_at OR p.changed_at = e.changed_at AND p.log_id < e.log_id)
QUALIFY logged_value IS DISTINCT FROM found_value
    AND row_number()
        OVER (PARTITION BY e.log_id, field_name ORDER BY p.changed_at DESC, p.log_id DESC) = 1
