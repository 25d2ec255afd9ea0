-- uses: export_cells
-- Each cell stripped, and as it reads in a date, time, money or int column.
WITH stripped AS (
    SELECT *,
        regexp_replace(cell_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stripped,
        regexp_replace(translate(cell_text, '$,', ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
            AS amount,
        regexp_extract(
            stripped,
            '^(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|[A-Za-z]+ \d\d?, \d{4}'
                || '|\d\d[A-Za-z]{3}\d{4})([ T]|$)',
            1
        ) AS day
    FROM export_cells
)
SELECT * EXCLUDE (amount, day),
    try_strptime(day, ['%Y-%m-%d', '%m/%d/%Y', '%B %d, %Y', '%d%b%Y'])::DATE::VARCHAR AS as_date,
    CASE
        WHEN regexp_full_match(stripped, '([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?') THEN stripped::TIME
        WHEN regexp_full_match(stripped, '(?i)(0?[1-9]|1[0-2]):[0-5]\d ?[ap]m')
            THEN strptime(upper(replace(stripped, ' ', '')), '%I:%M%p')::TIME
    END::VARCHAR AS as_time,
    if(regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), amount, NULL)
        AS as_money,
    if(regexp_full_match(stripped, '[+-]?\d+'), stripped, NULL) AS as_int
FROM stripped
