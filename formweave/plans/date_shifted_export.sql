-- Cells of subjects with a day offset, dictionary date fields shifted by it;
-- sentinel dates stay, unparsable dates become null, other cells pass.
WITH
-- include: current_cells
,
offsets AS (SELECT subject AS subject_id, arg_min(days, stat_hash) AS days FROM date_offsets GROUP BY subject),
date_fields AS (
    SELECT field_name AS variable
    FROM (SELECT field_name, arg_min(text_validation_type_or_show_slider_number, field_order) AS vt
          FROM dictionary GROUP BY field_name)
    WHERE contains(vt, 'date')
)
SELECT c.subject_id, c.event_name, c.variable,
       CASE WHEN f.variable IS NULL THEN c.value
            WHEN substr(c.value, 1, 10) IN ('1903-03-03', '1909-09-09') THEN c.value
            WHEN regexp_matches(c.value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_strptime(substr(c.value, 1, 10), '%Y-%m-%d') IS NOT NULL
                 AND (length(c.value) = 10 OR regexp_full_match(substr(c.value, 11), ' [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?'))
                 THEN strftime(CAST(try_strptime(substr(c.value, 1, 10), '%Y-%m-%d') AS DATE) + o.days, '%Y-%m-%d')
                      || substr(c.value, 11)
       END AS value
FROM cells c JOIN offsets o USING (subject_id) LEFT JOIN date_fields f USING (variable)
