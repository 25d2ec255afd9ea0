-- uses: checked_requests, stored_values
WITH judged AS (
    SELECT *, strip_accents(lower(coalesce(v['email'], v['invoice_number']))) AS claim,
        coalesce(record_id::VARCHAR, 'request ' || request_id) AS claimant,
        CASE
            WHEN change_kind NOT IN ('INSERT', 'UPDATE', 'DELETE')
                OR table_name NOT IN (SELECT target FROM column_rules WHERE takes_requests)
                THEN 'unsupported'
            WHEN NOT sound THEN 'unsound'
            WHEN orphaned THEN 'orphaned'
        END AS fault
    FROM checked_requests
), held AS (
    SELECT table_name, strip_accents(lower(text)) AS claim, list(record_id::VARCHAR) AS holders
    FROM stored_values WHERE column_name IN ('email', 'invoice_number')
    GROUP BY ALL
), claimed AS (
    SELECT table_name, claim, [arg_min(claimant, turn)] AS firsts
    FROM judged WHERE fault IS NULL
    GROUP BY ALL
), referenced AS (
    SELECT parent_table, text::BIGINT AS parent_id FROM stored_values WHERE parent_table IS NOT NULL
    UNION
    SELECT parent_table, try_cast(value AS BIGINT) FROM request_values
    WHERE request_id IN (SELECT request_id FROM judged WHERE fault IS NULL)
), screened AS (
    SELECT request_id, table_name, change_kind, record_id, turn,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN NOT list_contains(coalesce(holders, firsts), claimant) THEN 'duplicate'
            WHEN change_kind = 'DELETE' AND parent_id IS NOT NULL THEN 'restricted'
        END AS refusal,
        greatest(
            0,
            (SELECT max(id) FROM stored_keys k WHERE k.table_name = judged.table_name),
            max(record_id) FILTER (change_kind = 'INSERT') OVER (PARTITION BY table_name)
        ) AS last_key
    FROM judged
    LEFT JOIN held USING (table_name, claim)
    LEFT JOIN claimed USING (table_name, claim)
    LEFT JOIN referenced ON parent_table = table_name AND parent_id = record_id
), merged AS (
    SELECT request_id,
        coalesce(
            arg_max(change_kind = 'INSERT', turn) FILTER (change_kind != 'UPDATE')
                OVER (in_turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            id IS NOT NULL
        ) AND record_id IS NOT NULL AS finds_row,
        coalesce(record_id, last_key + count(*) FILTER (change_kind = 'INSERT') OVER in_turn)
            AS final_id,
        record_id IS NULL OR coalesce(
            arg_max(change_kind = 'INSERT', turn) FILTER (change_kind != 'UPDATE')
                OVER (PARTITION BY s.table_name, record_id),
            true
        ) AS is_kept
    FROM screened s
    LEFT JOIN stored_keys k ON k.table_name = s.table_name AND id = record_id
    WHERE refusal IS NULL
    WINDOW in_turn AS (PARTITION BY s.table_name, record_id ORDER BY turn)
)
SELECT request_id, table_name, change_kind,
    coalesce(refusal, if(finds_row = (change_kind = 'INSERT'), 'ignored', 'applied')) AS outcome,
    if(outcome = 'applied', final_id, NULL) AS row_id,
    if(outcome = 'applied', is_kept, NULL) AS row_kept
FROM screened
LEFT JOIN merged USING (request_id)
