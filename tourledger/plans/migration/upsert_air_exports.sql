-- uses: load_air_bookings
WITH winners AS (
    SELECT l.*
    FROM load_air_bookings l
    JOIN export_records USING (source_id)
    WHERE ticket_number IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY ticket_number ORDER BY exported_at DESC, source_id DESC) = 1
), merged AS (
    SELECT a.air_id AS stored_air_id, source_id, ticket_number,
        coalesce(w.departure_date, a.departure_date) AS departure_date,
        coalesce(w.client_id, a.client_id) AS client_id,
        coalesce(w.traveler_id, a.traveler_id) AS traveler_id,
        coalesce(w.segment1_airline, a.segment1_airline) AS segment1_airline,
        coalesce(w.segment1_flight_number, a.segment1_flight_number) AS segment1_flight_number,
        coalesce(w.segment1_departure_city, a.segment1_departure_city) AS segment1_departure_city,
        coalesce(w.segment1_departure_time, a.segment1_departure_time) AS segment1_departure_time,
        coalesce(w.segment1_arrival_city, a.segment1_arrival_city) AS segment1_arrival_city,
        coalesce(w.segment1_arrival_time, a.segment1_arrival_time) AS segment1_arrival_time,
        coalesce(w.airline_confirmation, a.airline_confirmation) AS airline_confirmation,
        coalesce(w.gds_pnr, a.gds_pnr) AS gds_pnr,
        if(a.air_id IS NULL, w.ticket_status, a.ticket_status) AS ticket_status, ticket_price
    FROM air_bookings a
    FULL JOIN winners w USING (ticket_number)
), same AS (
    SELECT * EXCLUDE (source_id, ticket_number, ticket_status, ticket_price) FROM merged
    INTERSECT
    SELECT air_id, departure_date, client_id, traveler_id, COLUMNS('^segment1'),
        airline_confirmation, gds_pnr
    FROM air_bookings
)
SELECT stored_air_id, source_id,
    CASE
        WHEN stored_air_id IS NULL THEN 'inserted'
        WHEN source_id IS NULL THEN 'untouched'
        WHEN stored_air_id IN (SELECT stored_air_id FROM same) THEN 'unchanged'
        ELSE 'updated'
    END AS outcome,
    * EXCLUDE (stored_air_id, source_id)
FROM merged
