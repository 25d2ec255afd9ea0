-- uses: accepted_records
SELECT
    source_id,
    place + (SELECT greatest(0, max(booking_id)) FROM service_bookings
        WHERE booking_type = 'Group Hotel') AS booking_id,
    v['client_id']::BIGINT AS client_id,
    NULL::BIGINT AS agent_id,
    v['group_name'] AS group_name,
    v['hotel_name'] AS hotel_name,
    v['start_date']::DATE AS start_date,
    v['end_date']::DATE AS end_date,
    (end_date - start_date)::INT AS number_of_nights,
    v['contracted_rate_net']::DECIMAL(10, 2) AS contracted_rate_net,
    v['contracted_rate_estimated_taxes']::DECIMAL(10, 2) AS contracted_rate_estimated_taxes,
    v['contracted_rate_gross']::DECIMAL(10, 2) AS contracted_rate_gross,
    v['confirmation_number'] AS confirmation_number,
    'Contracted' AS status,
    'USD' AS currency,
    'Net' AS rate_type
FROM accepted_records
WHERE export_kind = 'hotel_group'
