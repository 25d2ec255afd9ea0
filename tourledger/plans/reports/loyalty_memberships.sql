SELECT traveler_id,
    CASE name[1] WHEN 'f' THEN 'air' WHEN 'h' THEN 'hotel' WHEN 'r' THEN 'rail'
        ELSE 'car' END AS kind,
    regexp_extract(name, '\d')::INT AS slot,
    max(value) FILTER (name NOT LIKE '%number') AS brand,
    max(value) FILTER (name LIKE '%number') AS member_number
FROM travelers UNPIVOT (value FOR name IN (COLUMNS('^(ff|hh|rail|car)\d')))
GROUP BY ALL
