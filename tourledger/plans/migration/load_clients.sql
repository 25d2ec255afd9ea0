-- uses: accepted_records
SELECT
    source_id,
    place + (SELECT greatest(0, max(cid)) FROM client_accounts) AS cid,
    v['client_name'] AS client_name,
    v['client_type'] AS client_type,
    v['status'] AS status,
    v['client_enroll_date']::DATE AS client_enroll_date,
    v['primary_contact'] AS primary_contact,
    v['primary_email'] AS primary_email,
    v['primary_phone'] AS primary_phone,
    30 AS net_terms,
    TIMESTAMPTZ '2025-06-01 00:00:00+00' AS created_at
FROM accepted_records
WHERE export_kind = 'clients'
