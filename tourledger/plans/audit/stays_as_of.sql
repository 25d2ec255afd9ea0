-- uses: audit_values
WITH later AS (
    SELECT * FROM audit_log
    WHERE table_name = 'hotel_transient_bookings'
        AND changed_at > TIMESTAMPTZ '2025-04-15 00:00:00+00'
), undone AS (
    SELECT record_id AS hotel_id, count(*) AS entries,
        first(change_kind ORDER BY changed_at, log_id) AS first_kind
    FROM later
    GROUP BY ALL
), earliest AS (
    SELECT * FROM audit_values
    WHERE side = 'old_values' AND log_id IN (SELECT log_id FROM later)
    QUALIFY row_number() OVER (PARTITION BY record_id, field_name ORDER BY changed_at, log_id) = 1
), restored AS (
    SELECT hotel_id, coalesce(entries, 0) AS entries_undone, h.hotel_id IS NOT NULL AS still_stored,
        map_concat(MAP {
            'client_id': client_id::VARCHAR, 'traveler_id': traveler_id::VARCHAR,
            'hotel_name': hotel_name, 'check_in_date': check_in_date::VARCHAR,
            'check_out_date': check_out_date::VARCHAR, 'room_type': room_type,
            'gross_total': gross_total::VARCHAR, 'status': status
        }, coalesce(old_texts, MAP {})) AS v
    FROM hotel_transient_bookings h
    FULL JOIN undone USING (hotel_id)
    LEFT JOIN (
        SELECT record_id AS hotel_id, map(list(field_name), list(value)) AS old_texts
        FROM earliest GROUP BY ALL
    ) USING (hotel_id)
    WHERE (first_kind = 'INSERT' OR created_at > TIMESTAMPTZ '2025-04-15 00:00:00+00') IS NOT TRUE
)
SELECT hotel_id,
    try_cast(regexp_extract(v['client_id'], '^-?\d+$') AS BIGINT) AS client_id,
    try_cast(regexp_extract(v['traveler_id'], '^-?\d+$') AS BIGINT) AS traveler_id,
    v['hotel_name'] AS hotel_name,
    try_cast(regexp_extract(v['check_in_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS check_in_date,
    try_cast(regexp_extract(v['check_out_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS check_out_date,
    v['room_type'] AS room_type,
    try_cast(regexp_extract(v['gross_total'], '^-?\d+(\.\d+)?$') AS DECIMAL(10, 2)) AS gross_total,
    v['status'] AS status, entries_undone, still_stored
FROM restored
