-- uses: checked_cells
SELECT * FROM (
    SELECT source_id, file_name, export_kind, column_name, rule FROM checked_cells
        WHERE rule IS NOT NULL
    UNION ALL
    SELECT source_id, file_name, export_kind, '*', 'malformed'
    FROM split_records
    WHERE malformed AND (
        export_kind = 'air' AND list_has_any(headers, ['Hotel', 'Net Rate', 'Gross Rate'])
    ) IS NOT TRUE
)
WHERE export_kind IN ('travelers', 'air', 'hotel_transient', 'hotel_group', 'other', 'credits')
