-- uses: accepted_records
SELECT
    source_id,
    place + (SELECT greatest(0, max(user_id)) FROM app_users) AS user_id,
    v['first_name'] AS first_name,
    v['last_name'] AS last_name,
    first_name || '  ' || last_name AS full_name,
    v['email'] AS email,
    v['user_role'] AS user_role,
    v['is_active']::BOOLEAN AS is_active,
    false AS two_factor_enabled,
    'temp_password_hash' AS password_hash
FROM accepted_records
WHERE export_kind = 'users'
    AND strip_accents(v['email']) NOT IN (SELECT strip_accents(lower(email)) FROM app_users)
QUALIFY source_id = min(source_id) OVER (PARTITION BY strip_accents(v['email']))
