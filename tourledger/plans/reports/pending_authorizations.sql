-- uses: named_travelers
SELECT hotel_id, hotel_name, check_in_date,
    (check_in_date - DATE '2025-06-01')::INT AS days_to_check_in,
    agent_id, client_name, traveler_name
FROM hotel_transient_bookings h
LEFT JOIN client_accounts ON cid = h.client_id
LEFT JOIN named_travelers USING (traveler_id)
WHERE h.status = 'Confirmed' AND cca_needed AND cca_submitted_date IS NULL
