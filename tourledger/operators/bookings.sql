-- The bookings of all types in one shape.
SELECT
    * REPLACE (coalesce(currency, 'USD') AS currency),
    coalesce(status IN ('Cancelled', 'Voided', 'Refunded'), false) AS called_off
FROM (
    SELECT
        *, 'Air' AS booking_type, air_id AS booking_id, departure_date AS service_date,
        ticket_status AS status, ticket_price AS amount, airline_confirmation AS confirmation,
        segment1_departure_city || ' → ' || segment1_arrival_city AS details
    FROM air_bookings
    UNION ALL BY NAME
    SELECT
        *, 'Hotel' AS booking_type, hotel_id AS booking_id, check_in_date AS service_date,
        check_out_date AS end_date, gross_total AS amount, confirmation_number AS confirmation,
        hotel_name AS details
    FROM hotel_transient_bookings
    UNION ALL BY NAME
    SELECT
        *, 'Chauffeur' AS booking_type, chauffeur_id AS booking_id, ride_date AS service_date,
        primary_traveler_id AS traveler_id, quoted_rate AS amount,
        confirmation_number AS confirmation, movement_type || ' - ' || vehicle_type AS details
    FROM chauffeur_bookings
    UNION ALL BY NAME
    SELECT
        *, start_date AS service_date,
        if(booking_type = 'Group Hotel', contracted_rate_total, quoted_rate) AS amount
    FROM service_bookings
)
