-- uses: bookings
WITH checked AS (
    SELECT booking_type, booking_id, b.client_id, service_date,
        t.client_id != b.client_id AS traveler_of_other_client,
        i.client_id != b.client_id AS invoice_of_other_client,
        end_date < service_date AS ends_before_start,
        (booking_type, booking_id) IN (
            SELECT (booking_type, booking_id)
            FROM (SELECT booking_type, booking_id, unnest(additional_travelers) AS id FROM bookings)
            WHERE id IS NOT NULL AND id NOT IN (SELECT traveler_id FROM travelers)
        ) AS unknown_additional_traveler
    FROM bookings b
    LEFT JOIN travelers t USING (traveler_id)
    LEFT JOIN invoices i USING (invoice_id)
)
SELECT booking_type, booking_id, finding, client_id, service_date
FROM checked UNPIVOT (applies FOR finding IN (
    traveler_of_other_client, invoice_of_other_client, ends_before_start,
        unknown_additional_traveler
))
WHERE applies
