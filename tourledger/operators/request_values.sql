-- uses: requests, column_rules, stored_keys
-- Each column that a readable insert or update sets, with its value and the rule it breaks.
WITH given AS (
    SELECT r.*, rules.*, list_contains(json_keys(sent), column_name) AS named,
        if(named, sent ->> ('/' || column_name), default_value) AS text
    FROM requests r
    JOIN column_rules rules ON target = table_name AND takes_requests
    WHERE sent IS NOT NULL AND (change_kind = 'INSERT' OR change_kind = 'UPDATE' AND named)
), typed AS (
    SELECT *,
        CASE
            WHEN kind IN ('bigint', 'int') THEN regexp_full_match(text, '-?\d+')
            WHEN kind IN ('money', 'percent') THEN regexp_full_match(text, '-?\d+(\.\d+)?')
            WHEN kind = 'date'
                THEN regexp_full_match(text, '\d{4}-\d\d-\d\d')
                    AND try_cast(text AS DATE) IS NOT NULL
            WHEN kind = 'time' THEN regexp_full_match(text, '([01]\d|2[0-3])(:[0-5]\d){2}')
            WHEN kind = 'boolean' THEN text IN ('true', 'false')
            ELSE true
        END AS well_formed,
        CASE
            WHEN NOT well_formed THEN NULL
            WHEN len(listed) > 0 THEN [v FOR v IN listed IF lower(v) = lower(text)][1]
            WHEN kind = 'bigint' THEN try_cast(text AS BIGINT)::VARCHAR
            WHEN kind = 'int' THEN try_cast(text AS INTEGER)::VARCHAR
            WHEN kind = 'money' THEN try_cast(text AS DECIMAL(10, 2))::VARCHAR
            WHEN kind = 'percent' THEN try_cast(text AS DECIMAL(5, 2))::VARCHAR
            WHEN kind = 'id_list' THEN if(regexp_full_match(
                text, '\s*\[\s*((null|-?(0|[1-9]\d*))\s*(,\s*(null|-?(0|[1-9]\d*))\s*)*)?\]\s*'
            ), text, NULL)
            ELSE text
        END AS value
    FROM given
)
SELECT typed.*,
    CASE
        WHEN text IS NULL THEN if(required, 'required', NULL)
        WHEN length(text) > max_length THEN 'length'
        WHEN NOT well_formed THEN 'type'
        WHEN value IS NULL AND kind != 'id_list' THEN if(len(listed) > 0, 'value_list', 'range')
    END AS rule,
    parent_table IS NOT NULL AND value IS NOT NULL AND k.id IS NULL AS orphaned
FROM typed
LEFT JOIN stored_keys k ON k.table_name = parent_table AND k.id::VARCHAR = value
