-- uses: accepted_records
SELECT
    source_id,
    place + (SELECT greatest(0, max(chauffeur_id)) FROM chauffeur_bookings) AS chauffeur_id,
    v['ride_date']::DATE AS ride_date,
    v['client_id']::BIGINT AS client_id,
    v['primary_traveler_id']::BIGINT AS primary_traveler_id,
    v['movement_type'] AS movement_type,
    v['vehicle_type'] AS vehicle_type,
    v['pickup_time'] AS pickup_time,
    v['pickup_location'] AS pickup_location,
    v['dropoff_location'] AS dropoff_location,
    v['passenger_count']::INT AS passenger_count,
    0 AS luggage_count,
    v['confirmation_number'] AS confirmation_number,
    'Confirmed' AS status,
    v['quoted_rate']::DECIMAL(10, 2) AS quoted_rate
FROM accepted_records
WHERE export_kind = 'chauffeur'
