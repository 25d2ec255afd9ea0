-- uses: checked_requests
-- Each stored invoice with the net effect of its valid updates.
WITH applied AS (
    SELECT * FROM checked_requests
    WHERE table_name = 'invoices' AND change_kind = 'UPDATE' AND sound AND NOT orphaned
), versions AS (
    SELECT record_id AS invoice_id, turn, unnest(map_keys(v)) AS name, unnest(map_values(v)) AS text
    FROM applied
    UNION ALL
    SELECT invoice_id, 0, name, text
    FROM (SELECT invoice_id, COLUMNS(* EXCLUDE (invoice_id))::VARCHAR FROM invoices)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (invoice_id))))
), latest AS (
    SELECT invoice_id, name, last(text ORDER BY turn) AS text, count(DISTINCT [text]) > 1 AS changed
    FROM versions
    GROUP BY invoice_id, name
)
SELECT invoice_id, updated_at, map(list(name), list(text)) AS v, bool_or(changed) AS changed,
    (SELECT count(*) FROM applied WHERE record_id = invoice_id) AS requests_applied,
    (SELECT max(requested_at) FROM applied WHERE record_id = invoice_id) AS last_requested_at
FROM invoices
JOIN latest USING (invoice_id)
GROUP BY invoice_id, updated_at
