-- uses: accepted_records
SELECT
    source_id,
    place + (SELECT greatest(0, max(booking_id)) FROM service_bookings
        WHERE booking_type = 'Rental Car') AS booking_id,
    v['client_id']::BIGINT AS client_id,
    v['traveler_id']::BIGINT AS traveler_id,
    v['rental_company'] AS rental_company,
    v['vehicle_type'] AS vehicle_type,
    v['start_date']::DATE AS start_date,
    v['pickup_time'] AS pickup_time,
    v['end_date']::DATE AS end_date,
    v['confirmation_number'] AS confirmation_number,
    v['quoted_rate']::DECIMAL(10, 2) AS quoted_rate,
    v['commission']::DECIMAL(10, 2) AS commission
FROM accepted_records
WHERE export_kind = 'rental_cars'
