-- uses: request_values
SELECT request_id, table_name, column_name, parent_table, value::BIGINT AS missing_id
FROM request_values
WHERE orphaned
