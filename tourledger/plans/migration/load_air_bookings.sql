-- uses: accepted_records
SELECT
    source_id,
    place + (SELECT greatest(0, max(air_id)) FROM air_bookings) AS air_id,
    v['departure_date']::DATE AS departure_date,
    v['client_id']::BIGINT AS client_id,
    v['traveler_id']::BIGINT AS traveler_id,
    NULL::BIGINT AS agent_id,
    v['segment1_airline'] AS segment1_airline,
    v['segment1_flight_number'] AS segment1_flight_number,
    v['segment1_departure_city'] AS segment1_departure_city,
    v['segment1_departure_time'] AS segment1_departure_time,
    v['segment1_arrival_city'] AS segment1_arrival_city,
    v['segment1_arrival_time'] AS segment1_arrival_time,
    v['airline_confirmation'] AS airline_confirmation,
    v['gds_pnr'] AS gds_pnr,
    v['ticket_number'] AS ticket_number,
    'Sabre' AS booked_via,
    'Y' AS class_of_service,
    'Issued' AS ticket_status
FROM accepted_records
WHERE export_kind = 'air'
