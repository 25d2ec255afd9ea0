-- uses: export_cells, named_travelers
WITH named AS (
    SELECT n.source_id, n.cell_text AS name_text,
        (SELECT max(cid) FROM client_accounts WHERE client_name = c.cell_text) AS client_id,
        list_sort(regexp_extract_all(upper(n.cell_text), '[^\pZ\t-\r\x85,/]+')) AS tokens
    FROM export_cells n
    LEFT JOIN export_cells c ON c.source_id = n.source_id AND c.header_name = 'Clients'
    WHERE n.export_kind = 'other' AND n.header_name = 'NAME' AND n.cell_text IS NOT NULL
)
SELECT source_id, name_text, n.client_id, count(t.traveler_id) AS candidates,
    CASE candidates WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched'
        ELSE 'ambiguous' END AS match_status,
    if(candidates = 1, max(t.traveler_id), NULL) AS traveler_id
FROM named n
LEFT JOIN named_travelers t ON t.client_id = n.client_id AND len(tokens) > 0
    AND tokens = list_sort(regexp_extract_all(traveler_name, '[^\pZ\t-\r\x85,/]+'))
GROUP BY source_id, name_text, n.client_id
