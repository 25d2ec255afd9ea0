-- uses: account_columns
SELECT cid, client_name, account_group, account_name, account_value
FROM (SELECT cid, client_name, COLUMNS(* EXCLUDE (cid, client_name))::VARCHAR FROM client_accounts)
    UNPIVOT (account_value FOR account_name IN (COLUMNS(* EXCLUDE (cid, client_name))))
JOIN account_columns USING (account_name)
