-- uses: bookings
-- Each booking with each of its travelers, main or additional.
SELECT booking_type, booking_id, service_date, end_date, called_off, member AS traveler_id,
    bool_or(is_primary) AS is_primary
FROM (
    SELECT *, traveler_id AS member, true AS is_primary FROM bookings
    UNION ALL
    SELECT *, unnest(additional_travelers), false FROM bookings
)
WHERE member IS NOT NULL
GROUP BY ALL
