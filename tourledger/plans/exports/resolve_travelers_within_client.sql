-- uses: export_cells, named_travelers
WITH named AS (
    SELECT source_id, t.export_kind, t.cell_text AS traveler_name,
        (SELECT max(cid) FROM client_accounts WHERE client_name = c.cell_text) AS client_id
    FROM export_cells t
    JOIN export_cells c USING (source_id)
    WHERE t.header_name = 'Traveler' AND c.header_name = 'Client'
        AND t.export_kind IN ('air', 'hotel_transient', 'chauffeur', 'rental_cars')
)
SELECT source_id, export_kind, n.client_id, max(traveler_id) AS lookup_traveler_id,
    arg_max(t.client_id, traveler_id) AS lookup_client_id,
    count(*) FILTER (t.client_id = n.client_id) AS own_candidates,
    max(traveler_id) FILTER (t.client_id = n.client_id) AS own_traveler_id
FROM named n
JOIN named_travelers t USING (traveler_name)
GROUP BY source_id, export_kind, n.client_id
HAVING lookup_client_id != n.client_id
