-- uses: split_records
-- Each file with the kind and headers of its first record.
SELECT file_name, export_kind, coalesce(headers, []) AS headers,
    count(*) OVER (PARTITION BY file_name) AS records
FROM split_records
QUALIFY source_id = min(source_id) OVER (PARTITION BY file_name)
