-- uses: read_cells
-- Each distinct client and traveler name in the exports.
SELECT if(header_name = 'Traveler', 'traveler', 'client') AS entity, cell_text AS name_text,
    stripped,
    count(*) AS cells
FROM read_cells
WHERE header_name IN ('Client', 'Clients', 'Client ID', 'Traveler') AND cell_text IS NOT NULL
GROUP BY ALL
