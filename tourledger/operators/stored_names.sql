-- uses: named_travelers
-- The name of every client and traveler.
SELECT 'client' AS entity, cid AS id, client_name AS name_text, cid AS client_id
    FROM client_accounts
UNION ALL
SELECT 'traveler', traveler_id, traveler_name, client_id FROM named_travelers
