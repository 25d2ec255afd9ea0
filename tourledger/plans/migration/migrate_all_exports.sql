-- uses: migrated_records
WITH kinds (load_order, export_kind, stored) AS (
    SELECT 1, 'users', count(*) FROM app_users
    UNION ALL SELECT 2, 'clients', count(*) FROM client_accounts
    UNION ALL SELECT 3, 'travelers', count(*) FROM travelers
    UNION ALL SELECT 4, 'air', count(*) FROM air_bookings
    UNION ALL SELECT 5, 'hotel_transient', count(*) FROM hotel_transient_bookings
    UNION ALL SELECT 6, 'hotel_group', count(*) FROM service_bookings
        WHERE booking_type = 'Group Hotel'
    UNION ALL SELECT 7, 'other', count(*) FROM service_bookings WHERE booking_type = 'Other'
    UNION ALL SELECT 8, 'credits', count(*) FROM passenger_credits
    UNION ALL SELECT 9, 'chauffeur', count(*) FROM chauffeur_bookings
    UNION ALL SELECT 10, 'rental_cars', count(*) FROM service_bookings
        WHERE booking_type = 'Rental Car'
), outcomes AS (
    SELECT export_kind, CASE
        WHEN export_kind = 'air' AND list_has_any(headers, ['Hotel', 'Net Rate', 'Gross Rate'])
            THEN 'skipped'
        WHEN NOT malformed AND source_id NOT IN (SELECT source_id FROM export_cells) THEN 'blank'
        WHEN source_id IN (SELECT source_id FROM migrated_records) THEN 'loaded'
        ELSE 'rejected'
    END AS outcome
    FROM split_records
)
SELECT export_kind, load_order, count(outcome) AS records_read,
    count(*) FILTER (outcome = 'skipped') AS records_skipped,
    count(*) FILTER (outcome = 'blank') AS records_blank,
    count(*) FILTER (outcome = 'rejected') AS records_rejected,
    count(*) FILTER (outcome = 'loaded') AS rows_loaded, stored + rows_loaded AS rows_after
FROM kinds
LEFT JOIN outcomes USING (export_kind)
GROUP BY export_kind, load_order, stored
