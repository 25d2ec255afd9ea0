-- uses: bookings
WITH coded AS (
    SELECT *, upper(regexp_replace(
        if(booking_type = 'Air', ticket_number, confirmation_number),
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
    )) AS code
    FROM bookings
)
SELECT booking_type, booking_id, min(booking_id) OVER same AS original_booking_id, client_id, code,
    count(*) OVER same AS copies
FROM coded
WHERE code != ''
WINDOW same AS (PARTITION BY booking_type, client_id, traveler_id, service_date, code)
QUALIFY booking_id > original_booking_id
