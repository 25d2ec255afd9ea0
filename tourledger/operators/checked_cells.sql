-- uses: cleaned_cells, stored_names
-- The value of each loaded column, with names resolved against the store, and the rule it breaks.
WITH resolved AS (
    SELECT c.*, n.id, n.client_id
    FROM cleaned_cells c
    LEFT JOIN (
        SELECT * FROM stored_names QUALIFY id = max(id) OVER (PARTITION BY entity, name_text)
    ) n ON n.name_text = c.text AND starts_with(c.parent_table, n.entity)
)
SELECT source_id, file_name, export_kind, column_name,
    if(parent_table IS NULL, coalesce(spelling, text), id::VARCHAR) AS value,
    if(parent_table IS NOT NULL AND id IS NULL, 'required', rule) AS rule
FROM resolved
UNION ALL
SELECT source_id, file_name, export_kind, 'client_id', client_id::VARCHAR,
    if(id IS NULL, 'required', NULL)
FROM resolved
WHERE export_kind = 'credits' AND column_name = 'traveler_id'
