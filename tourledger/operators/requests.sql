-- Each write request once, with its payload if that is readable.
SELECT DISTINCT *,
    CASE WHEN json_valid(payload) AND NOT regexp_matches(payload, ',\s*}\s*$')
        THEN if(json_type(payload) = 'OBJECT', payload, NULL)
    END AS sent
FROM write_requests
