-- uses: export_cells
WITH contents AS (
    SELECT source_id, export_kind, file_name,
        list([header_name, cell_text] ORDER BY header_name) AS content
    FROM export_cells
    WHERE cell_text IS NOT NULL
    GROUP BY ALL
)
SELECT source_id, export_kind, file_name, first(source_id) OVER same AS first_source_id,
    first(file_name) OVER same AS first_file_name, row_number() OVER same AS copy_number
FROM contents
WINDOW same AS (PARTITION BY export_kind, content ORDER BY source_id)
QUALIFY copy_number > 1
