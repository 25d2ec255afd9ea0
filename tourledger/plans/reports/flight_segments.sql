WITH segments AS (
    SELECT air_id, traveler_id, departure_date, name[8]::INT AS slot,
        map(list(name[10:]), list(value)) AS v
    FROM air_bookings UNPIVOT (value FOR name IN (COLUMNS('^segment')))
    GROUP BY ALL
)
SELECT air_id, slot, (count(*) OVER (PARTITION BY air_id))::INT AS segment_count, traveler_id,
    departure_date, v['airline'] AS airline, v['flight_number'] AS flight_number,
    v['departure_city'] AS departure_city, v['departure_time'] AS departure_time,
    v['arrival_city'] AS arrival_city, v['arrival_time'] AS arrival_time
FROM segments
