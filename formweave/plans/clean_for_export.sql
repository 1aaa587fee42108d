-- Export cleaning of every current cell: null markers become null, a value of
-- digits, a dot and zeros loses the dot and zeros, CR, LF and tab are removed.
WITH
-- include: current_cells
SELECT subject_id, event_name, variable,
       CASE WHEN value IN ('nan', 'None', 'NaT', 'NoneRaw') THEN NULL
            ELSE regexp_replace(regexp_replace(value, '^([0-9]+)\.0+$', '\1'), '[\r\n\t]', '', 'g')
       END AS cleaned
FROM cells
