-- uses: migrated_records
WITH types (export_kind, booking_type, last_key) AS (
    SELECT 'air', 'Air', greatest(0, max(air_id)) FROM air_bookings
    UNION ALL SELECT 'hotel_transient', 'Hotel', greatest(0, max(hotel_id))
        FROM hotel_transient_bookings
    UNION ALL SELECT 'chauffeur', 'Chauffeur', greatest(0, max(chauffeur_id))
        FROM chauffeur_bookings
)
SELECT source_id, booking_type, last_key + source_id - first_id + 1 AS booking_id,
    coalesce(v['departure_date'], v['check_in_date'], v['ride_date'])::DATE AS service_date,
    v['client_id'] AS client_name, traveler_name,
    coalesce(
        v['segment1_departure_city'] || ' → ' || v['segment1_arrival_city'],
        v['hotel_name'],
        v['movement_type'] || ' - ' || v['vehicle_type']
    ) AS details,
    coalesce(v['airline_confirmation'], v['confirmation_number']) AS confirmation
FROM migrated_records
JOIN types USING (export_kind)
JOIN (SELECT export_kind, min(source_id) AS first_id FROM export_records GROUP BY ALL)
    USING (export_kind)
WHERE service_date BETWEEN DATE '2025-06-01' AND DATE '2025-07-01'
