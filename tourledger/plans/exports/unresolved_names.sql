-- uses: exported_names, stored_names
SELECT e.entity, e.name_text, cells, count(*) FILTER (s.name_text = e.name_text) AS candidates,
    max(id) FILTER (s.name_text = e.name_text) AS resolved_id, count(id) AS loose_candidates
FROM exported_names e
LEFT JOIN stored_names s ON s.entity = e.entity AND strip_accents(lower(stripped))
    = strip_accents(lower(regexp_replace(s.name_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '',
        'g')))
GROUP BY e.entity, e.name_text, cells
HAVING candidates != 1
