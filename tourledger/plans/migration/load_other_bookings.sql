-- uses: accepted_records
SELECT
    source_id,
    place + (SELECT greatest(0, max(booking_id)) FROM service_bookings
        WHERE booking_type = 'Other') AS booking_id,
    v['client_id']::BIGINT AS client_id,
    NULL::BIGINT AS traveler_id,
    NULL::BIGINT AS agent_id,
    v['service_type'] AS service_type,
    v['service_name'] AS service_name,
    v['vendor'] AS vendor,
    v['start_date']::DATE AS start_date,
    v['service_location'] AS service_location,
    v['description'] AS description,
    v['quoted_rate']::DECIMAL(10, 2) AS quoted_rate
FROM accepted_records
WHERE export_kind = 'other'
