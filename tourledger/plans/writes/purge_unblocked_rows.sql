-- uses: stored_values
WITH pointers AS (
    SELECT DISTINCT table_name, booking_type, record_id, parent_table, text::BIGINT AS parent_id
    FROM stored_values
    WHERE parent_table IS NOT NULL
), travelers_to_go AS (
    SELECT 'travelers' AS table_name, traveler_id AS record_id, count(parent_id) AS blocking_rows
    FROM travelers
    LEFT JOIN pointers ON parent_table = 'travelers' AND parent_id = traveler_id
    WHERE client_id IN (SELECT cid FROM client_accounts WHERE status = 'Former')
    GROUP BY traveler_id
), after_travelers AS (
    SELECT * FROM pointers
    ANTI JOIN (FROM travelers_to_go WHERE blocking_rows = 0) USING (table_name, record_id)
), clients_to_go AS (
    SELECT 'client_accounts' AS table_name, cid AS record_id, count(parent_id) AS blocking_rows
    FROM client_accounts
    LEFT JOIN after_travelers ON parent_table = 'client_accounts' AND parent_id = cid
    WHERE status = 'Former'
    GROUP BY cid
), after_clients AS (
    SELECT * FROM after_travelers
    ANTI JOIN (FROM clients_to_go WHERE blocking_rows = 0) USING (table_name, record_id)
), users_to_go AS (
    SELECT 'app_users' AS table_name, user_id AS record_id, count(parent_id) AS blocking_rows
    FROM app_users
    LEFT JOIN after_clients ON parent_table = 'app_users' AND parent_id = user_id
    WHERE NOT is_active
    GROUP BY user_id
)
SELECT table_name, record_id, if(blocking_rows = 0, 'deleted', 'blocked') AS outcome, blocking_rows
FROM (FROM travelers_to_go UNION ALL FROM clients_to_go UNION ALL FROM users_to_go)
