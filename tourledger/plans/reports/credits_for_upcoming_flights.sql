SELECT credit_id, c.traveler_id, amount, expiration_date, count(a.air_id) AS fitting_flights,
    first(a.air_id ORDER BY a.departure_date, a.air_id) AS air_id,
    min(a.departure_date) AS departure_date
FROM passenger_credits c
LEFT JOIN air_bookings a
    ON a.traveler_id = c.traveler_id AND upper(segment1_airline) = upper(airline)
    AND ticket_status = 'Issued' AND a.departure_date >= DATE '2025-06-01'
    AND coalesce(a.departure_date <= expiration_date, true)
WHERE status = 'Active' AND coalesce(expiration_date >= DATE '2025-06-01', true)
GROUP BY ALL
