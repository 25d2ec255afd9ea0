-- uses: bookings, named_travelers
SELECT booking_type, booking_id, service_date, client_name, traveler_name, details, confirmation
FROM bookings b
JOIN client_accounts ON cid = b.client_id
JOIN named_travelers USING (traveler_id)
WHERE booking_type IN ('Air', 'Hotel', 'Chauffeur')
    AND service_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-01' + 30
ORDER BY service_date, strip_accents(lower(client_name)), booking_type, booking_id
