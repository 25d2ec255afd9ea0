-- uses: bookings
SELECT booking_type, booking_id, service_date, end_date, client_id, traveler_id, agent_id,
    invoice_id, status, amount, currency
FROM bookings
