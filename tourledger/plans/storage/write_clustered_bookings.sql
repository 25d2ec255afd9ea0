-- uses: bookings
SELECT booking_type, coalesce(strftime(service_date, '%Y-%m'), 'none') AS service_month,
    count(*) AS bookings, count(DISTINCT client_id) AS distinct_clients,
    min(service_date) AS first_date, max(service_date) AS last_date
FROM bookings
GROUP BY ALL
