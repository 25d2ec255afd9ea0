-- uses: unbilled_bookings
-- The numbers hold for a store in which none of them is taken.
WITH owing AS (
    SELECT client_id, try_cast(sum(fee) AS DECIMAL(10, 2)) AS total_amount, count(fee) AS billed
    FROM unbilled_bookings
    GROUP BY client_id
), numbered AS (
    SELECT owing.*, coalesce(net_terms, 30) AS payment_terms, DATE '2025-06-01' AS today,
        row_number() OVER (ORDER BY client_id) + greatest(
            0, (SELECT max(invoice_id) FROM invoices), (SELECT max(invoice_id) FROM bookings)
        ) AS invoice_id
    FROM owing
    JOIN client_accounts ON cid = client_id
    WHERE total_amount > 0
)
SELECT client_id, invoice_id, 'FEE-' || invoice_id AS invoice_number, today AS invoice_date,
    CASE WHEN payment_terms BETWEEN DATE '0001-01-01' - today AND DATE '9999-12-31' - today
        THEN today + payment_terms
    END AS due_date,
    payment_terms, 'Draft' AS status, 'USD' AS currency, total_amount, billed AS bookings
FROM numbered
