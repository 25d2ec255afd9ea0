-- uses: stored_values
WITH doomed AS (
    SELECT 'client_accounts' AS parent_table, cid AS parent_id FROM client_accounts
        WHERE status = 'Former'
    UNION ALL
    SELECT 'travelers', traveler_id FROM travelers JOIN client_accounts ON cid = client_id
    WHERE status = 'Former'
    UNION ALL
    SELECT 'app_users', user_id FROM app_users WHERE NOT is_active
)
SELECT parent_table, parent_id, table_name AS child_table, column_name AS child_column,
    count(*) AS blocking_rows
FROM doomed
JOIN stored_values USING (parent_table)
WHERE text = parent_id::VARCHAR
GROUP BY ALL
