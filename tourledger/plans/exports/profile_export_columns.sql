-- uses: export_cells
SELECT export_kind, header_name, count(*) AS records,
    count(*) FILTER (coalesce(field_text, '') = '') AS empty_cells,
    count(*) FILTER (field_text != '' AND cell_text IS NULL) AS marker_cells,
    count(cell_text) AS filled_cells, count(DISTINCT cell_text) AS distinct_values,
    max(length(cell_text))::INT AS max_length
FROM export_cells
GROUP BY ALL
