WITH billed AS (
    SELECT * REPLACE (coalesce(currency, 'USD') AS currency)
    FROM invoices
    WHERE status IN ('Sent', 'Paid', 'Overdue')
), lines AS (
    SELECT *, invoice_date AS line_date, 'invoice' AS line_kind, total_amount AS amount FROM billed
    UNION ALL
    SELECT *, coalesce(payment_date, invoice_date), 'payment', -paid_amount FROM billed
    WHERE paid_amount != 0
)
SELECT client_id, currency, row_number() OVER account AS line_number, line_date, line_kind,
    invoice_id, amount, (sum(amount) OVER account)::DECIMAL(20, 2) AS running_balance
FROM lines
WINDOW account AS (PARTITION BY client_id, currency ORDER BY line_date, line_kind, invoice_id)
