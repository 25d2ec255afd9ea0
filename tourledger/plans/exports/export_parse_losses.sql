-- uses: read_cells, export_columns, column_rules
SELECT export_kind, header_name, cell_text, kind AS value_type, count(*) AS cells,
    count(DISTINCT file_name) AS files, min(source_id) AS first_source_id
FROM read_cells
JOIN export_columns USING (export_kind, header_name)
JOIN column_rules USING (target, column_name)
WHERE cell_text IS NOT NULL AND CASE kind
    WHEN 'date' THEN as_date WHEN 'time' THEN as_time WHEN 'money' THEN as_money
        WHEN 'int' THEN as_int
    ELSE cell_text
END IS NULL
GROUP BY ALL
