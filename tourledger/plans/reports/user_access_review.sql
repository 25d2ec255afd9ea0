-- uses: bookings
WITH sees AS (
    SELECT user_id, client_id
    FROM app_users
    JOIN (
        SELECT cid AS client_id FROM client_accounts
        UNION SELECT client_id FROM travelers
        UNION SELECT client_id FROM bookings
    ) ON is_active AND (user_role = 'admin' OR list_contains(clients_access_to, client_id))
), grants AS (
    SELECT DISTINCT user_id, unnest(clients_access_to) AS cid FROM app_users
)
SELECT user_id, user_role, is_active,
    (SELECT count(*) FROM sees s JOIN client_accounts ON cid = client_id
        WHERE s.user_id = u.user_id)
        AS visible_clients,
    (SELECT count(*) FROM sees s JOIN travelers USING (client_id) WHERE s.user_id = u.user_id)
        AS visible_travelers,
    (SELECT count(*) FROM sees s JOIN bookings USING (client_id) WHERE s.user_id = u.user_id)
        AS visible_bookings,
    (SELECT count(cid) FROM grants g ANTI JOIN client_accounts USING (cid)
        WHERE g.user_id = u.user_id)
        AS stale_grants
FROM app_users u
