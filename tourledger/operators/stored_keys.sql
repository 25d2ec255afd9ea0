-- The key of every row that a request can address.
SELECT 'app_users' AS table_name, 'user_id' AS column_name, user_id AS id FROM app_users
UNION ALL SELECT 'client_accounts', 'cid', cid FROM client_accounts
UNION ALL SELECT 'travelers', 'traveler_id', traveler_id FROM travelers
UNION ALL SELECT 'air_bookings', 'air_id', air_id FROM air_bookings
UNION ALL SELECT 'hotel_transient_bookings', 'hotel_id', hotel_id FROM hotel_transient_bookings
UNION ALL SELECT 'chauffeur_bookings', 'chauffeur_id', chauffeur_id FROM chauffeur_bookings
UNION ALL SELECT 'passenger_credits', 'credit_id', credit_id FROM passenger_credits
UNION ALL SELECT 'invoices', 'invoice_id', invoice_id FROM invoices
