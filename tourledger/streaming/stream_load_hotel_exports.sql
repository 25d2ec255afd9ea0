-- uses: load_hotel_transient
-- The ids are those that result when all records arrive in one batch.
WITH arrived AS (
    SELECT *, (client_id, traveler_id, hotel_name, check_in_date, check_out_date, confirmation_number)
        AS stay
    FROM (FROM load_hotel_transient UNION ALL BY NAME FROM hotel_transient_bookings)
)
SELECT client_id, traveler_id, hotel_name, check_in_date, check_out_date, confirmation_number,
    number_of_nights, status, source_id, hotel_id
FROM arrived
QUALIFY source_id IS NOT NULL
    AND row_number() OVER (PARTITION BY stay ORDER BY source_id NULLS FIRST) = 1
