-- uses: merged_stays
SELECT hotel_id, origin, v['client_id']::BIGINT AS client_id,
    v['traveler_id']::BIGINT AS traveler_id, v['agent_id']::BIGINT AS agent_id,
    v['hotel_name'] AS hotel_name, v['check_in_date']::DATE AS check_in_date,
    v['check_out_date']::DATE AS check_out_date,
    (check_out_date - check_in_date)::INT AS number_of_nights, v['room_type'] AS room_type,
    v['gross_total']::DECIMAL(10, 2) AS gross_total, v['currency'] AS currency,
    v['confirmation_number'] AS confirmation_number, v['status'] AS status,
    v['cca_needed']::BOOLEAN AS cca_needed
FROM merged_stays
