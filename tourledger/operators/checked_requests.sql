-- uses: request_values
-- Each request with its values by column, and whether it is sound and orphaned.
SELECT r.*, j.v, change_kind = 'DELETE' OR sent IS NOT NULL AND coalesce(j.broken, 0) = 0 AS sound,
    coalesce(j.orphaned, false) AS orphaned,
    row_number() OVER (ORDER BY requested_at, request_id) AS turn
FROM requests r
LEFT JOIN (
    SELECT request_id, map(list(column_name), list(value)) AS v, count(rule) AS broken,
        bool_or(orphaned) AS orphaned
    FROM request_values
    GROUP BY request_id
) j USING (request_id)
