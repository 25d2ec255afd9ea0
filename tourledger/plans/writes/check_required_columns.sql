-- uses: request_values
SELECT request_id, table_name, change_kind, column_name, if(named, 'null', 'omitted') AS reason
FROM request_values
WHERE rule = 'required'
