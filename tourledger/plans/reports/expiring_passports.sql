-- uses: named_travelers
SELECT traveler_id, slot, client_id, traveler_name, country, expiration_date,
    (expiration_date - DATE '2025-06-01')::INT AS days_left,
    coalesce(other > DATE '2025-06-01' + 180, false) AS has_other_valid_passport
FROM (
    SELECT *, 1 AS slot, passport_1_country AS country,
        passport_1_expiration_date AS expiration_date,
        passport_2_expiration_date AS other
    FROM named_travelers
    UNION ALL
    SELECT *, 2, passport_2_country, passport_2_expiration_date, passport_1_expiration_date
    FROM named_travelers
)
WHERE days_left BETWEEN 0 AND 180
