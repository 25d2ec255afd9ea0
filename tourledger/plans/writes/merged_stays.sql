-- uses: stay_versions
-- The values by column of each stay that exists after all requests.
SELECT hotel_id,
    CASE
        WHEN min(turn) > 0 THEN 'inserted' WHEN max(turn) > 0 THEN 'updated' ELSE 'stored'
    END AS origin,
    list_reduce(list(coalesce(v, MAP {}) ORDER BY turn), lambda a, b: map_concat(a, b)) AS v
FROM stay_versions
WHERE survives
GROUP BY hotel_id
