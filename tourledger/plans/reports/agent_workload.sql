-- uses: bookings
SELECT agent_id, date_trunc('week', service_date)::DATE AS week_start,
    first_name || ' ' || last_name AS agent_name, count(*) AS bookings,
    count(DISTINCT client_id) AS distinct_clients, count(DISTINCT traveler_id) AS distinct_travelers
FROM bookings
LEFT JOIN app_users ON user_id = agent_id
WHERE service_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
GROUP BY ALL
