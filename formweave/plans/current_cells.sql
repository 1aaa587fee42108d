-- Shared common table expressions: the latest non-blank value of every
-- (subject, event, variable) and the form each variable is routed to.
cells AS (
    SELECT subject_id, event_name, variable, value, source_mdate
    FROM (SELECT subject_id, redcap_event_name AS event_name, variable,
                 trim(raw_value, ' ' || chr(9) || chr(13) || chr(10)) AS value, source_mdate
          FROM redcap_cells) t
    WHERE value <> ''
    QUALIFY row_number() OVER (PARTITION BY subject_id, event_name, variable
                               ORDER BY source_mdate DESC, value DESC) = 1
),
routes AS (
    SELECT field_name AS variable, arg_min(form_name, field_order) AS form_name
    FROM dictionary GROUP BY field_name
),
routed AS (
    SELECT c.*, coalesce(r.form_name, 'uncategorized') AS form_name
    FROM cells c LEFT JOIN routes r USING (variable)
)
