-- uses: bookings
-- The exact figures that approx_distinct_travelers estimates.
SELECT coalesce(booking_type, 'All') AS booking_type, coalesce(month, year, 'all') AS period,
    count(*) AS bookings, count(DISTINCT traveler_id) AS travelers
FROM (
    SELECT *, strftime(service_date, '%Y') AS year, strftime(service_date, '%Y-%m') AS month
    FROM bookings
    WHERE NOT called_off AND service_date IS NOT NULL AND traveler_id IS NOT NULL
) served
GROUP BY ROLLUP (served.booking_type), ROLLUP (year, month)
ORDER BY ALL
