WITH RECURSIVE halves AS (
    SELECT traveler_id, name, regexp_extract(name, '^(passport_\d|ff\d)') AS slot,
        upper(regexp_replace(text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS half
    FROM (SELECT * REPLACE (date_of_birth::VARCHAR AS date_of_birth) FROM travelers)
        UNPIVOT (text FOR name IN (
            COLUMNS('^ff\d|^passport_\d_(number|country)'), primary_email, date_of_birth
        ))
), held AS (
    SELECT traveler_id, list_prepend(left(slot, 1), list(half ORDER BY name)) AS identifier
    FROM halves
    WHERE half != ''
    GROUP BY traveler_id, slot
    HAVING count(*) = 2
), linked AS (
    SELECT traveler_id, traveler_id AS other_id FROM travelers
    UNION
    SELECT linked.traveler_id, b.traveler_id
    FROM linked
    JOIN held a ON a.traveler_id = other_id
    JOIN held b ON b.identifier = a.identifier
)
SELECT traveler_id, person_id, count(*) OVER person AS records,
    count(DISTINCT client_id) OVER person AS distinct_clients
FROM (SELECT traveler_id, min(other_id) AS person_id FROM linked GROUP BY ALL)
JOIN travelers USING (traveler_id)
WINDOW person AS (PARTITION BY person_id)
