WITH RECURSIVE steps AS (
    SELECT DISTINCT a.air_id AS source, b.air_id AS target
    FROM passenger_credits c
    JOIN air_bookings a ON a.ticket_number = mco_ticket_number AND a.traveler_id = c.traveler_id
    JOIN air_bookings b ON b.air_id = used_for_booking_id AND b.air_id != a.air_id
    WHERE c.status = 'Used'
), walks AS (
    SELECT source AS origin, [target] AS path FROM steps
        WHERE source NOT IN (SELECT target FROM steps)
    UNION ALL
    SELECT origin, list_append(path, target)
    FROM walks JOIN steps ON source = path[-1] AND NOT list_contains(path, target)
)
SELECT origin AS original_air_id, air_id, min(len(path))::INT AS exchanges,
    air_id NOT IN (SELECT source FROM steps) AS is_final, departure_date
FROM walks
JOIN air_bookings ON air_id = path[-1]
GROUP BY origin, air_id, departure_date
