-- uses: merged_stays
WITH compared AS (
    SELECT hotel_id AS record_id, a.v AS earlier, b.v AS later,
        unnest(list_distinct(list_concat(map_keys(a.v), map_keys(b.v)))) AS column_name
    FROM (SELECT * FROM stay_versions WHERE turn = 0) a
    FULL JOIN merged_stays b USING (hotel_id)
)
SELECT record_id,
    CASE WHEN earlier IS NULL THEN 'INSERT' WHEN later IS NULL THEN 'DELETE' ELSE 'UPDATE' END
        AS change_kind,
    column_name, earlier[column_name] AS old_value, later[column_name] AS new_value
FROM compared
WHERE old_value IS DISTINCT FROM new_value
