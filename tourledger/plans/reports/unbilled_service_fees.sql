-- uses: unbilled_bookings
SELECT client_id, booking_type, count(*) AS bookings, count(*) - count(fee) AS unpriced_bookings,
    coalesce(sum(fee), 0)::DECIMAL(20, 2) AS fee_total, min(service_date) AS oldest_service_date
FROM unbilled_bookings
GROUP BY ALL
