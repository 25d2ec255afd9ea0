-- uses: bookings
SELECT booking_type, booking_id, b.client_id, b.invoice_id,
    CASE
        WHEN b.invoice_id IS NULL THEN 'uninvoiced'
        WHEN i.invoice_id IS NULL THEN 'missing_invoice'
        ELSE 'invoiced'
    END AS link_status,
    invoice_number, i.status AS invoice_status
FROM bookings b
LEFT JOIN invoices i ON i.invoice_id = b.invoice_id
WHERE booking_type != 'Greeter'
