WITH marked AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at)
        + INTERVAL 30 MINUTE AS after_pause
    FROM audit_log
    WHERE user_id IS NOT NULL AND changed_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY changed_at)
        AS number
    FROM marked
)
SELECT user_id, min(changed_at) AS session_start, max(changed_at) AS session_end,
    count(*) AS entries,
    count(*) FILTER (change_kind = 'DELETE') AS deletes
FROM numbered
GROUP BY user_id, number
