WITH profiles AS (
    SELECT 'app_users' AS table_name, count(*) AS row_count, min(#1) AS min_key, max(#1) AS max_key,
        (SELECT to_json(c) FROM (SELECT count(COLUMNS(*)) FROM app_users) c) AS filled
    FROM app_users
    UNION ALL
    SELECT 'client_accounts', count(*), min(#1), max(#1),
        (SELECT to_json(c) FROM (SELECT count(COLUMNS(*)) FROM client_accounts) c)
    FROM client_accounts
    UNION ALL
    SELECT 'travelers', count(*), min(#1), max(#1),
        (SELECT to_json(c) FROM (SELECT count(COLUMNS(*)) FROM travelers) c)
    FROM travelers
    UNION ALL
    SELECT 'air_bookings', count(*), min(#1), max(#1),
        (SELECT to_json(c) FROM (SELECT count(COLUMNS(*)) FROM air_bookings) c)
    FROM air_bookings
    UNION ALL
    SELECT 'hotel_transient_bookings', count(*), min(#1), max(#1),
        (SELECT to_json(c) FROM (SELECT count(COLUMNS(*)) FROM hotel_transient_bookings) c)
    FROM hotel_transient_bookings
    UNION ALL
    SELECT 'chauffeur_bookings', count(*), min(#1), max(#1),
        (SELECT to_json(c) FROM (SELECT count(COLUMNS(*)) FROM chauffeur_bookings) c)
    FROM chauffeur_bookings
    UNION ALL
    SELECT 'service_bookings', count(*), min(#1), max(#1),
        (SELECT to_json(c) FROM (SELECT count(COLUMNS(*)) FROM service_bookings) c)
    FROM service_bookings
    UNION ALL
    SELECT 'passenger_credits', count(*), min(#1), max(#1),
        (SELECT to_json(c) FROM (SELECT count(COLUMNS(*)) FROM passenger_credits) c)
    FROM passenger_credits
    UNION ALL
    SELECT 'invoices', count(*), min(#1), max(#1),
        (SELECT to_json(c) FROM (SELECT count(COLUMNS(*)) FROM invoices) c)
    FROM invoices
    UNION ALL
    SELECT 'audit_log', count(*), min(#1), max(#1),
        (SELECT to_json(c) FROM (SELECT count(COLUMNS(*)) FROM audit_log) c)
    FROM audit_log
)
SELECT table_name, column_name, row_count,
    row_count - (filled ->> column_name)::BIGINT AS null_count,
    min_key, max_key
FROM (SELECT *, unnest(json_keys(filled)) AS column_name FROM profiles)
