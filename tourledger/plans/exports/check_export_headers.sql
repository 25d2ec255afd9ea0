-- uses: export_files, export_columns, column_rules
SELECT file_name, export_kind, header_name,
    CASE
        WHEN default_value IS NOT NULL THEN 'defaulted'
        WHEN required THEN 'missing_required'
        ELSE 'missing_optional'
    END AS finding,
    default_value
FROM export_files
JOIN export_columns USING (export_kind)
JOIN column_rules USING (target, column_name)
WHERE NOT list_contains(headers, header_name)
UNION
SELECT file_name, export_kind, header_name, 'unused', NULL
FROM (SELECT *, unnest(headers) AS header_name FROM export_files)
ANTI JOIN export_columns USING (export_kind, header_name)
WHERE export_kind IN (SELECT export_kind FROM export_columns)
