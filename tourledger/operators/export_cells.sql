-- uses: split_records
-- One row per distinct header of each record that is neither malformed nor blank.
SELECT source_id, file_name, export_kind, header_name,
    fields[list_position(headers, header_name)] AS field_text,
    if(field_text IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ), NULL, field_text) AS cell_text
FROM (SELECT *, unnest(list_distinct(headers)) AS header_name FROM split_records
    WHERE NOT malformed)
QUALIFY count(cell_text) OVER (PARTITION BY source_id) > 0
