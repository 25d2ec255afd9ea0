-- uses: accepted_records
SELECT
    source_id,
    place + (SELECT greatest(0, max(traveler_id)) FROM travelers) AS traveler_id,
    v['last_name'] || '/' || v['first_name'] || coalesce(' ' || v['middle_name'], '') AS full_name,
    v['client_id']::BIGINT AS client_id,
    v['first_name'] AS first_name,
    v['middle_name'] AS middle_name,
    v['last_name'] AS last_name,
    v['date_of_birth']::DATE AS date_of_birth,
    v['gender'] AS gender,
    v['nationality'] AS nationality,
    v['type_vip_management_crew'] AS type_vip_management_crew,
    v['tour_role'] AS tour_role,
    v['primary_email'] AS primary_email,
    v['primary_phone'] AS primary_phone,
    v['alternate_email'] AS alternate_email,
    v['alternate_phone'] AS alternate_phone,
    v['home_street_address'] AS home_street_address,
    v['home_city'] AS home_city,
    v['home_state_region'] AS home_state_region,
    v['home_zip_postal_code'] AS home_zip_postal_code,
    v['home_country'] AS home_country,
    v['emergency_contact_name'] AS emergency_contact_name,
    v['emergency_contact_relationship'] AS emergency_contact_relationship,
    v['emergency_contact_phone'] AS emergency_contact_phone,
    v['emergency_contact_email'] AS emergency_contact_email,
    v['passport_1_number'] AS passport_1_number,
    v['passport_1_country'] AS passport_1_country,
    v['passport_1_issue_date']::DATE AS passport_1_issue_date,
    v['passport_1_expiration_date']::DATE AS passport_1_expiration_date,
    v['passport_1_scan'] AS passport_1_scan,
    v['air_class_of_service'] AS air_class_of_service,
    v['hotel_room_type'] AS hotel_room_type,
    v['seat_preference'] AS seat_preference,
    v['meal_preference'] AS meal_preference,
    v['special_assistance_required'] AS special_assistance_required,
    v['preferred_airline'] AS preferred_airline,
    v['ff1_airline'] AS ff1_airline,
    v['ff1_number'] AS ff1_number,
    v['ff2_airline'] AS ff2_airline,
    v['ff2_number'] AS ff2_number,
    v['ff3_airline'] AS ff3_airline,
    v['ff3_number'] AS ff3_number,
    v['ff4_airline'] AS ff4_airline,
    v['ff4_number'] AS ff4_number,
    v['ff5_airline'] AS ff5_airline,
    v['ff5_number'] AS ff5_number,
    v['ff6_airline'] AS ff6_airline,
    v['ff6_number'] AS ff6_number,
    v['ff7_airline'] AS ff7_airline,
    v['ff7_number'] AS ff7_number,
    v['ff8_airline'] AS ff8_airline,
    v['ff8_number'] AS ff8_number,
    v['ff9_airline'] AS ff9_airline,
    v['ff9_number'] AS ff9_number,
    v['preferred_hotel'] AS preferred_hotel,
    v['hh1_brand'] AS hh1_brand,
    v['hh1_number'] AS hh1_number,
    v['hh2_brand'] AS hh2_brand,
    v['hh2_number'] AS hh2_number,
    v['hh3_brand'] AS hh3_brand,
    v['hh3_number'] AS hh3_number,
    v['hh4_brand'] AS hh4_brand,
    v['hh4_number'] AS hh4_number,
    v['hh5_brand'] AS hh5_brand,
    v['hh5_number'] AS hh5_number,
    v['hh6_brand'] AS hh6_brand,
    v['hh6_number'] AS hh6_number,
    v['hh7_brand'] AS hh7_brand,
    v['hh7_number'] AS hh7_number,
    v['global_entry_tsa_pre_nexus'] AS global_entry_tsa_pre_nexus,
    v['notes'] AS notes
FROM accepted_records
WHERE export_kind = 'travelers'
