-- uses: read_cells, export_columns, column_rules
-- What each loadable record offers each column that its kind fills, before names are resolved.
SELECT r.source_id, r.file_name, r.export_kind, rules.*,
    CASE
        WHEN c.source_id IS NULL THEN default_value
        WHEN kind = 'date' THEN as_date
        WHEN kind = 'time' THEN as_time
        WHEN kind = 'money' THEN as_money
        WHEN kind = 'int' THEN as_int
        WHEN kind = 'boolean' THEN coalesce(lower(cell_text) = 'true', false)::VARCHAR
        WHEN cleaning = 'NAME' THEN upper(stripped)
        WHEN cleaning = 'EMAIL' THEN lower(stripped)
        WHEN cleaning = 'CODE' THEN upper(cell_text)
        ELSE cell_text
    END AS text,
    [v FOR v IN listed IF lower(v) = lower(text)][1] AS spelling,
    CASE
        WHEN text IS NULL THEN if(required, 'required', NULL)
        WHEN length(text) > max_length THEN 'length'
        WHEN len(listed) > 0 AND spelling IS NULL THEN 'value_list'
        WHEN kind = 'money' AND try_cast(text AS DECIMAL(10, 2)) IS NULL THEN 'range'
        WHEN kind = 'int' AND try_cast(text AS INTEGER) IS NULL THEN 'range'
    END AS rule
FROM split_records r
JOIN export_columns m USING (export_kind)
JOIN column_rules rules USING (target, column_name)
LEFT JOIN read_cells c ON c.source_id = r.source_id AND c.header_name = m.header_name
WHERE r.source_id IN (SELECT source_id FROM read_cells)
    AND NOT (r.export_kind = 'air' AND list_has_any(r.headers, ['Hotel', 'Net Rate', 'Gross Rate']))
