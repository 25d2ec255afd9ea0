-- uses: read_cells, named_travelers
WITH both_sides AS (
    SELECT max(cell_text) FILTER (header_name = 'Traveler') AS traveler_name,
        max(upper(cell_text)) FILTER (header_name = 'Airline') AS airline,
        max(try_cast(as_money AS DECIMAL(10, 2))) FILTER (header_name = 'Amount') AS amount,
        max(as_date::DATE) FILTER (header_name = 'Expiration Date') AS expiration_date,
        max(cell_text) FILTER (header_name = 'MCO/Ticket #') AS mco_ticket_number, true AS exported
    FROM read_cells
    WHERE export_kind = 'credits'
    GROUP BY source_id
    UNION ALL
    SELECT traveler_name, upper(airline), amount, expiration_date, mco_ticket_number, false
    FROM passenger_credits
    LEFT JOIN named_travelers USING (traveler_id)
)
SELECT traveler_name, airline, amount, expiration_date, mco_ticket_number,
    count(*) FILTER (exported) AS exported_count, count(*) FILTER (NOT exported) AS stored_count,
    if(exported_count > stored_count, 'missing', 'extra') AS finding
FROM both_sides
GROUP BY 1, 2, 3, 4, 5
HAVING exported_count != stored_count
