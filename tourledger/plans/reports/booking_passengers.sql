-- uses: passengers, named_travelers
SELECT booking_type, booking_id, traveler_id, is_primary, traveler_name, service_date
FROM passengers
LEFT JOIN named_travelers USING (traveler_id)
WHERE booking_type IN ('Chauffeur', 'Greeter')
