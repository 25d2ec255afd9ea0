-- uses: bookings
WITH stays AS (SELECT * FROM bookings WHERE booking_type = 'Hotel' AND NOT called_off)
SELECT a.hotel_id, b.hotel_id AS other_hotel_id, traveler_id,
    greatest(a.check_in_date, b.check_in_date) AS first_shared_night,
    (least(a.check_out_date, b.check_out_date) - first_shared_night)::INT AS shared_nights,
    strip_accents(lower(a.hotel_name)) = strip_accents(lower(b.hotel_name)) AS same_hotel
FROM stays a
JOIN stays b USING (traveler_id)
WHERE a.hotel_id < b.hotel_id AND shared_nights > 0
