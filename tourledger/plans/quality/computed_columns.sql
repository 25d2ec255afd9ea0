-- uses: named_travelers
SELECT 'app_users' AS table_name, user_id AS record_id, 'full_name' AS column_name,
    first_name || ' ' || coalesce(middle_name, '') || ' ' || last_name AS text_value,
    NULL::DECIMAL(11, 2) AS number_value
FROM app_users
UNION ALL
SELECT 'travelers', traveler_id, 'full_name', traveler_name, NULL FROM named_travelers
UNION ALL
SELECT 'hotel_transient_bookings', hotel_id, 'number_of_nights', NULL,
    (check_out_date - check_in_date)::DECIMAL(11, 2)
FROM hotel_transient_bookings
UNION ALL
SELECT 'service_bookings', booking_id, 'number_of_nights', NULL,
    (end_date - start_date)::DECIMAL(11, 2)
FROM service_bookings WHERE booking_type = 'Group Hotel'
UNION ALL
SELECT 'invoices', invoice_id, 'balance_due', NULL, total_amount - paid_amount FROM invoices
