-- uses: cleaned_cells, named_travelers
-- The records that a whole migration loads, with their values by column and names unresolved.
WITH sound AS (
    SELECT source_id, export_kind, map(list(column_name), list(coalesce(spelling, text))) AS v,
        coalesce(v['traveler_id'], v['primary_traveler_id']) AS traveler_name
    FROM cleaned_cells
    GROUP BY source_id, export_kind
    HAVING count(rule) = 0
), with_client AS (
    SELECT * FROM sound
    WHERE v['client_id'] IS NULL OR v['client_id'] IN (
        SELECT client_name FROM client_accounts
        UNION SELECT v['client_name'] FROM sound WHERE export_kind = 'clients'
    )
)
SELECT * FROM with_client
WHERE export_kind != 'users' AND (traveler_name IS NULL OR traveler_name IN (
    SELECT traveler_name FROM named_travelers
    UNION SELECT v['last_name'] || '/' || v['first_name'] || coalesce(' ' || v['middle_name'], '')
    FROM with_client WHERE export_kind = 'travelers'
))
UNION ALL
SELECT * FROM sound
WHERE export_kind = 'users'
    AND strip_accents(v['email']) NOT IN (SELECT strip_accents(lower(email)) FROM app_users)
QUALIFY source_id = min(source_id) OVER (PARTITION BY strip_accents(v['email']))
