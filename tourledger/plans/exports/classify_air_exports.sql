-- uses: export_files
SELECT file_name, list_has_any(headers, ['Hotel', 'Net Rate', 'Gross Rate']) AS looks_like_hotel,
    coalesce(array_to_string(
        [h FOR h IN ['Hotel', 'Net Rate', 'Gross Rate'] IF list_contains(headers, h)], ', '
    ), '') AS hotel_headers,
    coalesce(array_to_string(headers[:10], ', '), '') AS first_headers, records AS record_count
FROM export_files
WHERE export_kind = 'air'
