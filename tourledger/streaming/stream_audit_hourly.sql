SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start, table_name,
    count(*) FILTER (change_kind = 'INSERT') AS inserts,
    count(*) FILTER (change_kind = 'UPDATE') AS updates,
    count(*) FILTER (change_kind = 'DELETE') AS deletes,
    count(*) - count(user_id) AS entries_without_user
FROM audit_log
WHERE changed_at IS NOT NULL
GROUP BY ALL
