-- Travelers with their full names.
SELECT *, upper(last_name || '/' || first_name || coalesce(' ' || middle_name, '')) AS traveler_name
FROM travelers
