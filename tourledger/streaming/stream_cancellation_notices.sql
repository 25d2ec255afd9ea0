-- uses: audit_values, bookings
WITH called_off AS (
    SELECT *, CASE table_name
        WHEN 'air_bookings' THEN 'Air'
        WHEN 'hotel_transient_bookings' THEN 'Hotel'
        WHEN 'chauffeur_bookings' THEN 'Chauffeur'
    END AS booking_type, record_id AS booking_id
    FROM audit_values
    WHERE change_kind = 'UPDATE' AND value IN ('Cancelled', 'Voided', 'Refunded')
        AND field_name = if(table_name = 'air_bookings', 'ticket_status', 'status')
)
SELECT log_id, booking_type, booking_id, value AS new_status, changed_at, service_date, client_id,
    primary_email AS client_email, email AS agent_email
FROM called_off
LEFT JOIN bookings USING (booking_type, booking_id)
LEFT JOIN client_accounts ON cid = client_id
LEFT JOIN app_users ON user_id = lead_agent_1
WHERE booking_type IS NOT NULL
    AND log_id NOT IN (SELECT log_id FROM called_off WHERE side = 'old_values')
