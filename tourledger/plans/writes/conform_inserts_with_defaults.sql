-- uses: checked_requests
SELECT
    request_id,
    record_id AS chauffeur_id,
    v['ride_date']::DATE AS ride_date,
    v['client_id']::BIGINT AS client_id,
    v['primary_traveler_id']::BIGINT AS primary_traveler_id,
    v['agent_id']::BIGINT AS agent_id,
    try(v['additional_travelers']::JSON::BIGINT[]) AS additional_travelers,
    v['vendor'] AS vendor,
    v['movement_type'] AS movement_type,
    v['vehicle_type'] AS vehicle_type,
    v['pickup_time'] AS pickup_time,
    v['pickup_location'] AS pickup_location,
    v['dropoff_location'] AS dropoff_location,
    v['passenger_count']::INT AS passenger_count,
    v['luggage_count']::INT AS luggage_count,
    v['chauffeur_company'] AS chauffeur_company,
    v['confirmation_number'] AS confirmation_number,
    v['passenger_contact'] AS passenger_contact,
    v['passenger_contact_number'] AS passenger_contact_number,
    v['status'] AS status,
    v['quoted_rate']::DECIMAL(10, 2) AS quoted_rate,
    v['invoice_id']::BIGINT AS invoice_id,
    v['booked_by']::BIGINT AS booked_by,
    v['inputted_by']::BIGINT AS inputted_by,
    v['remarks'] AS remarks,
    TIMESTAMPTZ '2025-06-01 00:00:00+00' AS created_at,
    created_at AS updated_at
FROM checked_requests
WHERE table_name = 'chauffeur_bookings' AND change_kind = 'INSERT' AND sent IS NOT NULL
