-- uses: bookings
-- The past, standing bookings without an invoice, each with its service fee, if any.
SELECT client_id, booking_type, service_date,
    CASE
        WHEN booking_type = 'Air' THEN ticket_fee
        WHEN service_date < rates_as_of_date OR service_date > rates_expiration_date THEN NULL
        WHEN booking_type = 'Hotel' THEN hotel_bookings
        WHEN booking_type = 'Chauffeur' THEN chauffer_booking
        ELSE car_rental_booking
    END AS fee
FROM bookings
LEFT JOIN client_accounts ON cid = client_id
WHERE booking_type IN ('Air', 'Hotel', 'Chauffeur', 'Rental Car')
    AND invoice_id IS NULL AND NOT called_off AND service_date < DATE '2025-06-01'
