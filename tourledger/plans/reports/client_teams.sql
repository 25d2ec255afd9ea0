SELECT cid, name[:-3] AS team_role, name[-1]::INT AS slot, user_id,
    first_name || ' ' || last_name AS user_name, email, is_active
FROM client_accounts
    UNPIVOT (user_id FOR name IN (COLUMNS('^(lead_agent|assigned_agent|coordinator|finance)_\d')))
LEFT JOIN app_users USING (user_id)
