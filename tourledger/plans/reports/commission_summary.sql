-- uses: bookings
SELECT agent_id, booking_type, currency, first_name || ' ' || last_name AS agent_name,
    count(*) AS bookings, sum(commission)::DECIMAL(20, 2) AS commission_total
FROM bookings
LEFT JOIN app_users ON user_id = agent_id
WHERE booking_type IN ('Air', 'Group Hotel', 'Rental Car') AND commission IS NOT NULL
GROUP BY ALL
