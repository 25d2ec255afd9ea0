SELECT user_id, table_name, change_kind, email, is_active, count(*) AS entries,
    count(DISTINCT record_id) AS records_touched,
    min(changed_at) AS first_change, max(changed_at) AS last_change
FROM audit_log
LEFT JOIN app_users USING (user_id)
GROUP BY ALL
