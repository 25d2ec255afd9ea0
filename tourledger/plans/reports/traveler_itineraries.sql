-- uses: passengers, named_travelers
SELECT traveler_id, traveler_name,
    (row_number()
        OVER (PARTITION BY traveler_id ORDER BY service_date, booking_type, booking_id))::INT
        AS item_number,
    booking_type, booking_id, service_date, end_date, is_primary
FROM passengers
JOIN named_travelers USING (traveler_id)
WHERE NOT called_off AND service_date BETWEEN DATE '2025-06-01' AND DATE '2025-08-31'
