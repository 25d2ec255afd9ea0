-- uses: column_rules
-- Every value in the store as text, with the rules of its column.
WITH stored AS (
    SELECT 'app_users' AS table_name, user_id AS record_id, to_json(t) AS content FROM app_users t
    UNION ALL SELECT 'client_accounts', cid, to_json(t) FROM client_accounts t
    UNION ALL SELECT 'travelers', traveler_id, to_json(t) FROM travelers t
    UNION ALL SELECT 'air_bookings', air_id, to_json(t) FROM air_bookings t
    UNION ALL SELECT 'hotel_transient_bookings', hotel_id, to_json(t)
        FROM hotel_transient_bookings t
    UNION ALL SELECT 'chauffeur_bookings', chauffeur_id, to_json(t) FROM chauffeur_bookings t
    UNION ALL SELECT 'service_bookings', booking_id, to_json(t) FROM service_bookings t
    UNION ALL SELECT 'passenger_credits', credit_id, to_json(t) FROM passenger_credits t
    UNION ALL SELECT 'invoices', invoice_id, to_json(t) FROM invoices t
    UNION ALL SELECT 'audit_log', log_id, to_json(t) FROM audit_log t
), entries AS (
    SELECT table_name, content ->> 'booking_type' AS booking_type, record_id,
        unnest(map_entries(content::MAP(VARCHAR, JSON))) AS entry
    FROM stored
)
SELECT table_name, booking_type, record_id, entry.value ->> '$' AS text, rules.*
FROM entries
JOIN column_rules rules ON column_name = entry.key AND target = if(
    booking_type IN ('Group Hotel', 'Rental Car', 'Greeter', 'Other'), booking_type, table_name
)
