SELECT cid, fee_name, fee_amount, rates_as_of_date AS valid_from, rates_expiration_date AS valid_to,
    coalesce(valid_from <= DATE '2025-06-01', true)
        AND coalesce(valid_to >= DATE '2025-06-01', true)
        AS in_force
FROM client_accounts UNPIVOT (fee_amount FOR fee_name IN (
    COLUMNS('_tf$|_refund$|_bookings?$'), air_charters, cca_charge, rail_ticket,
        after_hours_emergency_line
))
