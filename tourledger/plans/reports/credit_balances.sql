SELECT traveler_id, upper(airline) AS airline, coalesce(currency, 'USD') AS currency,
    count(*) FILTER (usable) AS usable_credits,
    sum(if(usable, amount, 0))::DECIMAL(20, 2) AS usable_amount,
    count(*) FILTER (NOT usable) AS lapsed_credits,
    sum(if(usable, 0, amount))::DECIMAL(20, 2) AS lapsed_amount,
    min(expiration_date) FILTER (usable) AS next_expiration
FROM (SELECT *, coalesce(expiration_date >= DATE '2025-06-01', true) AS usable
    FROM passenger_credits)
WHERE status = 'Active'
GROUP BY ALL
