-- uses: checked_requests
-- Each column of each stay as stored (turn 0) and as set by each valid request.
WITH own AS (
    SELECT * FROM checked_requests WHERE table_name = 'hotel_transient_bookings'
), keyed AS (
    SELECT change_kind, if(record_id IS NULL, 1e18, turn) AS turn, v, coalesce(
        record_id,
        greatest(
            0,
            (SELECT max(hotel_id) FROM hotel_transient_bookings),
            (SELECT max(record_id) FROM own WHERE change_kind = 'INSERT')
        ) + row_number() OVER (PARTITION BY record_id ORDER BY own.turn)
    ) AS hotel_id
    FROM own
    WHERE sound AND NOT orphaned AND (record_id IS NOT NULL OR change_kind = 'INSERT')
    UNION ALL
    SELECT 'INSERT', 0, map(list(name), list(text)), hotel_id
    FROM (
        SELECT hotel_id, COLUMNS(* EXCLUDE (hotel_id, created_at, updated_at))::VARCHAR
        FROM hotel_transient_bookings
    ) UNPIVOT (text FOR name IN (COLUMNS(* EXCLUDE (hotel_id))))
    GROUP BY hotel_id
), deleted AS (
    SELECT *, max(if(change_kind = 'DELETE', turn, -1)) OVER (PARTITION BY hotel_id) AS last_delete
    FROM keyed
), created AS (
    SELECT *, min(turn) FILTER (change_kind = 'INSERT' AND turn > last_delete)
        OVER (PARTITION BY hotel_id) AS creation
    FROM deleted
)
SELECT hotel_id, turn, v, turn = creation OR turn > creation AND change_kind = 'UPDATE' AS survives
FROM created
