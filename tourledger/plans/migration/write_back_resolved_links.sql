-- uses: migrated_records, read_cells
-- New keys rise with source_id above all stored ones, so 2^60 + source_id orders them rightly.
WITH added AS (
    SELECT *, (1::BIGINT << 60) + source_id AS id FROM migrated_records
), clients AS (
    SELECT name, max(id) AS client_id
    FROM (
        SELECT client_name AS name, cid AS id FROM client_accounts
        UNION ALL SELECT v['client_name'], id FROM added WHERE export_kind = 'clients'
    )
    GROUP BY name
), people AS (
    SELECT *, list_sort(regexp_extract_all(name, '[^\pZ\t-\r\x85,/]+')) AS words
    FROM (
        SELECT traveler_id AS id, client_id, traveler_name AS name FROM named_travelers
        UNION ALL
        SELECT id, client_id,
            v['last_name'] || '/' || v['first_name'] || coalesce(' ' || v['middle_name'], '')
        FROM added JOIN clients ON name = v['client_id'] WHERE export_kind = 'travelers'
    )
), users AS (
    SELECT lower(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS sought,
        arg_max(email, id) AS agent_email
    FROM (
        SELECT email, user_id AS id FROM app_users
        UNION ALL SELECT v['email'], id FROM added WHERE export_kind = 'users'
    )
    GROUP BY sought
), linked AS (
    SELECT a.source_id, a.export_kind, agent_email,
        (SELECT max(id) FROM people p WHERE p.name = traveler_name) AS loaded_id,
        (SELECT max(id) FROM people p WHERE p.name = traveler_name AND p.client_id = c.client_id)
            AS own_id,
        (
            SELECT if(count(*) = 1, max(id), NULL) FROM people p
            WHERE p.client_id = c.client_id AND len(words) > 0
                AND words = list_sort(regexp_extract_all(upper(n.cell_text), '[^\pZ\t-\r\x85,/]+'))
        ) AS matched_id
    FROM added a
    LEFT JOIN clients c ON c.name = v['client_id']
    LEFT JOIN read_cells e ON e.source_id = a.source_id AND e.header_name = 'Agent Email'
    LEFT JOIN read_cells n
        ON n.source_id = a.source_id AND n.header_name = 'NAME' AND n.export_kind = 'other'
    LEFT JOIN users ON sought = lower(e.stripped)
    WHERE a.export_kind NOT IN ('users', 'clients')
), settled AS (
    SELECT *, coalesce(matched_id, own_id, loaded_id) AS id FROM linked
)
SELECT s.source_id, s.export_kind, agent_email,
    CASE WHEN matched_id IS NOT NULL THEN 'filled' WHEN own_id != loaded_id THEN 'corrected'
        ELSE 'none'
    END AS traveler_change,
    if(added.id IS NULL, s.id, NULL) AS stored_traveler_id, added.source_id AS traveler_source_id
FROM settled s
LEFT JOIN added ON added.id = s.id
