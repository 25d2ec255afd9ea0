-- Each name in the readable old or new values of each audit entry.
WITH images AS (
    SELECT log_id, table_name, record_id, change_kind, changed_at, side, image
    FROM audit_log UNPIVOT (image FOR side IN (old_values, new_values))
    WHERE CASE WHEN json_valid(image) THEN json_type(image) = 'OBJECT' END
)
SELECT * EXCLUDE (image), image ->> ('/' || field_name) AS value
FROM (SELECT *, unnest(json_keys(image)) AS field_name FROM images)
