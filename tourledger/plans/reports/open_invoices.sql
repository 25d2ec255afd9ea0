SELECT client_id, coalesce(currency, 'USD') AS currency, count(*) AS open_count,
    count(*) FILTER (overdue) AS overdue_count,
    count(*) - count(paid_amount) AS unknown_balance_count,
    coalesce(sum(balance), 0)::DECIMAL(21, 2) AS open_balance,
    coalesce(sum(balance) FILTER (overdue), 0)::DECIMAL(21, 2) AS overdue_balance,
    min(due_date) FILTER (overdue) AS oldest_due_date
FROM (
    SELECT *, total_amount - paid_amount AS balance, due_date < DATE '2025-06-01' AS overdue
    FROM invoices
)
WHERE status IN ('Sent', 'Overdue')
GROUP BY ALL
