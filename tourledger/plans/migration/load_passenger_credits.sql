-- uses: accepted_records
SELECT
    source_id,
    place + (SELECT greatest(0, max(credit_id)) FROM passenger_credits) AS credit_id,
    v['client_id']::BIGINT AS client_id,
    v['traveler_id']::BIGINT AS traveler_id,
    NULL::BIGINT AS agent_id,
    v['airline'] AS airline,
    v['amount']::DECIMAL(10, 2) AS amount,
    'USD' AS currency,
    v['expiration_date']::DATE AS expiration_date,
    v['mco_ticket_number'] AS mco_ticket_number,
    'Active' AS status
FROM accepted_records
WHERE export_kind = 'credits'
