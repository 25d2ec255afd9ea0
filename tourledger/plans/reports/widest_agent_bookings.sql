-- uses: bookings
SELECT user_id, booking_type, booking_id, client_id, traveler_id, service_date
FROM (
    SELECT * FROM app_users
    WHERE user_role = 'agent' AND is_active
    ORDER BY coalesce(list_unique(clients_access_to), 0) DESC, user_id
    LIMIT 1
)
JOIN bookings ON list_contains(clients_access_to, client_id)
