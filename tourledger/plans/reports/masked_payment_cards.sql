WITH cards AS (
    SELECT cid, name[13]::INT AS slot, map(list(name[15:]), list(value)) AS v
    FROM client_accounts UNPIVOT (value FOR name IN (COLUMNS('^credit_card_')))
    GROUP BY ALL
), split AS (
    SELECT *, regexp_extract(v['number'], '(?s)^.*\d((\D*\d){4}\D*)$', 1) AS shown FROM cards
)
SELECT cid, slot, v['nickname'] AS nickname, v['type'] AS card_type,
    regexp_replace(left(v['number'], length(v['number']) - length(shown)), '\d', '*', 'g') || shown
        AS masked_number,
    v['expiration'] AS expiration, v['name'] AS holder_name,
    coalesce(v['security_code'], '') != '' AS has_security_code
FROM split
