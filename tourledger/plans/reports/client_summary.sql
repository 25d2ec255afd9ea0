SELECT cid, client_name AS name, client_type AS type, status, primary_email,
    (SELECT first_name || ' ' || last_name FROM app_users WHERE user_id = lead_agent_1)
        AS lead_agent_name,
    (SELECT first_name || ' ' || last_name FROM app_users WHERE user_id = assigned_agent_1)
        AS assigned_agent_name,
    (SELECT count(*) FROM travelers WHERE client_id = cid) AS total_travelers,
    (SELECT count(*) FROM air_bookings WHERE client_id = cid) AS total_air_bookings,
    (SELECT count(*) FROM hotel_transient_bookings WHERE client_id = cid) AS total_hotel_bookings
FROM client_accounts
