SELECT table_name, record_id,
    count(*) FILTER (change_kind = 'INSERT') AS inserts,
    count(*) FILTER (change_kind = 'UPDATE') AS updates,
    count(*) FILTER (change_kind = 'DELETE') AS deletes,
    count(DISTINCT user_id) AS editors, min(changed_at) AS first_change,
        max(changed_at) AS last_change,
    last(change_kind ORDER BY changed_at NULLS FIRST, log_id) AS last_change_kind,
    last(user_id ORDER BY changed_at NULLS FIRST, log_id) AS last_user_id,
    coalesce(array_to_string(
        list_sort(list_distinct(flatten(list(changed_fields) FILTER (change_kind = 'UPDATE')))), ','
    ), '') AS updated_fields
FROM audit_log
GROUP BY table_name, record_id
