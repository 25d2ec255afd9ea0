-- uses: bookings
SELECT booking_type AS type, booking_id AS id, service_date AS date, details
FROM bookings
WHERE booking_type IN ('Air', 'Hotel', 'Chauffeur')
    AND service_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    AND client_id = (SELECT client_id
        FROM air_bookings GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
ORDER BY date, type, id
