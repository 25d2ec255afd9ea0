-- uses: bookings
-- The prices, in order, whose quantiles approx_fare_percentiles estimates.
SELECT upper(segment1_airline) AS airline, class_of_service, list(amount ORDER BY amount) AS prices
FROM bookings
WHERE booking_type = 'Air' AND NOT called_off AND amount > 0
GROUP BY ALL
