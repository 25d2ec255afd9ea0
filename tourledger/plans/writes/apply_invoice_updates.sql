-- uses: invoice_updates
SELECT invoice_id, v['status'] AS status, v['due_date']::DATE AS due_date,
    v['total_amount']::DECIMAL(10, 2) AS total_amount,
        v['paid_amount']::DECIMAL(10, 2) AS paid_amount,
    total_amount - paid_amount AS balance_due, requests_applied, changed,
    if(changed, TIMESTAMPTZ '2025-06-01 00:00:00+00', updated_at) AS updated_at
FROM invoice_updates
