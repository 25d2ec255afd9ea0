-- uses: checked_requests
WITH inserts AS (
    SELECT *, strip_accents(lower(v['invoice_number'])) AS number FROM checked_requests
    WHERE table_name = 'invoices' AND change_kind = 'INSERT'
), taken AS (
    SELECT record_id, number, turn FROM inserts WHERE sound AND NOT orphaned
    UNION ALL
    SELECT invoice_id, strip_accents(lower(invoice_number)), 0 FROM invoices
), checked AS (
    SELECT *, CASE
        WHEN NOT sound THEN 'unsound'
        WHEN orphaned THEN 'orphaned'
        WHEN turn > (SELECT min(turn) FROM taken t WHERE t.number = i.number) THEN 'duplicate'
        WHEN turn > (SELECT min(turn) FROM taken t WHERE t.record_id = i.record_id) THEN 'duplicate'
        ELSE 'appended'
    END AS outcome
    FROM inserts i
), written AS (
    SELECT request_id,
        coalesce(
            record_id,
            greatest(0, (SELECT max(invoice_id) FROM invoices),
                (SELECT max(record_id) FROM inserts))
                + row_number() OVER (PARTITION BY record_id ORDER BY turn)
        ) AS invoice_id,
        v['client_id']::BIGINT AS client_id, v['invoice_number'] AS invoice_number,
        v['invoice_date']::DATE AS invoice_date, v['due_date']::DATE AS due_date,
            v['status'] AS status,
        v['total_amount']::DECIMAL(10, 2) AS total_amount,
        v['paid_amount']::DECIMAL(10, 2) AS paid_amount, total_amount - paid_amount AS balance_due,
        v['currency'] AS currency, v['payment_terms']::INT AS payment_terms
    FROM checked
    WHERE outcome = 'appended'
)
SELECT * FROM (SELECT request_id, outcome FROM checked) LEFT JOIN written USING (request_id)
