-- uses: bookings, export_cells
WITH codes AS (
    SELECT mco_ticket_number AS code FROM passenger_credits
    UNION SELECT invoice_reference FROM service_bookings
    UNION SELECT cell_text FROM export_cells
    WHERE header_name IN ('Confirmation Number', 'confirmation_number', 'PNR')
), carried AS (
    SELECT booking_type AS record_type, booking_id AS record_id, matched_column, client_id,
        service_date AS record_date, text
    FROM bookings UNPIVOT (
        text FOR matched_column
            IN (airline_confirmation, ticket_number, gds_pnr, confirmation_number)
    )
    WHERE booking_type = 'Air' OR matched_column = 'confirmation_number'
    UNION ALL
    SELECT 'Invoice', invoice_id, 'invoice_number', client_id, invoice_date, invoice_number
    FROM invoices
)
SELECT * EXCLUDE (text)
FROM codes
JOIN carried ON strip_accents(lower(code)) = strip_accents(lower(text))
WHERE code != ''
