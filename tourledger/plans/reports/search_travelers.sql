-- uses: named_travelers
SELECT traveler_id, last_name, traveler_name, type_vip_management_crew, client_id, client_name
FROM named_travelers
LEFT JOIN client_accounts ON cid = client_id
WHERE strip_accents(lower(last_name)) IN ('ovandrek', 'tolmarith', 'nandrevo')
    AND strip_accents(lower(type_vip_management_crew)) IN ('vip', 'talent', 'crew')
