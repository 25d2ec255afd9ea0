-- uses: named_travelers
SELECT air_id, departure_date, a.client_id, traveler_id, traveler_name,
    greatest(passport_1_expiration_date, passport_2_expiration_date) AS latest_expiration,
    CASE
        WHEN latest_expiration IS NULL THEN 'no_passport'
        WHEN latest_expiration < DATE '2025-06-01' THEN 'expired'
        WHEN latest_expiration < departure_date THEN 'expires_before_flight'
    END AS problem
FROM air_bookings a
JOIN named_travelers USING (traveler_id)
WHERE ticket_status = 'Issued' AND departure_date >= DATE '2025-06-01' AND problem IS NOT NULL
