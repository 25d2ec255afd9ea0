-- uses: read_cells
SELECT source_id, export_kind, lower(stripped) AS agent_email, user_id, user_role, is_active
FROM read_cells
LEFT JOIN app_users
    ON lower(stripped) = lower(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
WHERE header_name = 'Agent Email' AND cell_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY user_id DESC) = 1
