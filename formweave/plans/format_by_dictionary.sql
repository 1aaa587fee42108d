-- Date, datetime and time fields (by each field's first dictionary entry)
-- rendered in their export formats; unparsable or impossible values are null.
WITH
-- include: current_cells
,
types AS (
    SELECT field_name AS variable,
           arg_min(text_validation_type_or_show_slider_number, field_order) AS validation
    FROM dictionary GROUP BY field_name
),
parsed AS (
    SELECT c.*, t.validation,
           CASE WHEN regexp_full_match(c.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(c.value, '%Y-%m-%d')
                WHEN regexp_full_match(c.value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{1,2}')
                     THEN try_strptime(c.value, '%Y-%m-%d %H:%M')
                WHEN regexp_full_match(c.value, '[0-9]{1,2}:[0-9]{1,2}')
                     THEN try_strptime('1900-01-01 ' || c.value, '%Y-%m-%d %H:%M')
           END AS ts
    FROM cells c JOIN types t USING (variable)
    WHERE t.validation IN ('date_ymd', 'datetime_ymd', 'time')
)
SELECT subject_id, event_name, variable, value,
       CASE validation WHEN 'date_ymd' THEN strftime(ts, '%Y-%m-%d')
                       WHEN 'datetime_ymd' THEN strftime(ts, '%Y-%m-%d %H:%M')
                       ELSE strftime(ts, '%H:%M') END AS formatted
FROM parsed
