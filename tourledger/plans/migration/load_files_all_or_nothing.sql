-- uses: export_files, quarantine_export_records
WITH counted AS (
    SELECT file_name, count(*) FILTER (is_blank) AS blank, count(*) FILTER (is_bad) AS bad,
        min(source_id) FILTER (is_bad) AS first_bad
    FROM (
        SELECT *, source_id IN (SELECT source_id FROM quarantine_export_records) AS is_bad,
            NOT malformed AND source_id NOT IN (SELECT source_id FROM export_cells) AS is_blank
        FROM split_records
    )
    GROUP BY file_name
)
SELECT file_name, export_kind,
    CASE
        WHEN export_kind = 'air' AND list_has_any(headers, ['Hotel', 'Net Rate', 'Gross Rate'])
            THEN 'mislabelled'
        WHEN blank = records THEN 'empty'
        WHEN bad > 0 THEN 'rolled_back'
        ELSE 'committed'
    END AS outcome,
    records AS records_read, blank AS records_blank,
    if(outcome = 'rolled_back', bad, 0) AS records_bad,
    if(outcome = 'rolled_back', first_bad, NULL) AS first_bad_source_id,
    if(outcome = 'committed', records - blank, 0) AS rows_written
FROM export_files
JOIN counted USING (file_name)
WHERE export_kind IN ('travelers', 'air', 'hotel_transient', 'hotel_group', 'other', 'credits')
