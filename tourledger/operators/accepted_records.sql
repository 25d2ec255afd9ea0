-- uses: checked_cells
-- The records that break no column rule: their values by column, and their place in their kind.
SELECT source_id, export_kind, map(list(column_name), list(value)) AS v,
    source_id + 1 - (SELECT min(e.source_id) FROM export_records e
        WHERE e.export_kind = j.export_kind)
        AS place
FROM checked_cells j
GROUP BY source_id, export_kind
HAVING count(rule) = 0
