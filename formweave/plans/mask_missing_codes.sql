-- Medication cells with in-band missing codes nulled: exact codes -3, -9,
-- 99999, 999999; dates in 1909; sentinel times 09:09, 03:03 and 03:33 set to midnight.
WITH
-- include: current_cells
SELECT subject_id, event_name, variable, value,
       CASE WHEN value IN ('-3', '-9', '99999', '999999') THEN NULL
            WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2})?') AND substr(value, 1, 4) = '1909' THEN NULL
            WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                 AND substr(value, 12, 5) IN ('09:09', '03:03', '03:33') THEN substr(value, 1, 11) || '00:00'
            ELSE value END AS masked_value
FROM cells
WHERE starts_with(variable, 'chrpharm_')
