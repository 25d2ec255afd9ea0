-- uses: accepted_records
SELECT
    source_id,
    place + (SELECT greatest(0, max(hotel_id)) FROM hotel_transient_bookings) AS hotel_id,
    v['client_id']::BIGINT AS client_id,
    v['traveler_id']::BIGINT AS traveler_id,
    NULL::BIGINT AS agent_id,
    v['hotel_name'] AS hotel_name,
    v['hotel_chain'] AS hotel_chain,
    v['check_in_date']::DATE AS check_in_date,
    v['check_out_date']::DATE AS check_out_date,
    (check_out_date - check_in_date)::INT AS number_of_nights,
    v['room_type'] AS room_type,
    v['confirmation_number'] AS confirmation_number,
    'Confirmed' AS status,
    'USD' AS currency,
    'Direct' AS booking_source,
    v['cca_needed']::BOOLEAN AS cca_needed,
    v['cca_submitted_date']::DATE AS cca_submitted_date
FROM accepted_records
WHERE export_kind = 'hotel_transient'
