-- uses: bookings
SELECT (grouping(client_id) + grouping(service_year) + grouping(booking_type))::INT AS total_level,
    currency, client_id, service_year, booking_type, count(*) AS bookings,
    count(amount) AS priced_bookings, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS spend
FROM (SELECT *, year(service_date)::INT AS service_year FROM bookings WHERE NOT called_off)
GROUP BY currency, ROLLUP (client_id, service_year, booking_type)
