-- Export records with their headers and fields, which are null for an invalid line.
WITH lines AS (
    SELECT source_id, 'header' AS part, regexp_replace(header_line, '^\x{FEFF}+', '') AS line
    FROM export_records
    UNION ALL
    SELECT source_id, 'record', coalesce(record_text, '') FROM export_records
), split AS (
    SELECT source_id, part, [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields
    FROM lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+')
)
SELECT e.*, h.fields AS headers, r.fields,
    coalesce(len(r.fields) > len(h.fields), true) AS malformed
FROM export_records e
LEFT JOIN split h ON h.source_id = e.source_id AND h.part = 'header'
LEFT JOIN split r ON r.source_id = e.source_id AND r.part = 'record'
