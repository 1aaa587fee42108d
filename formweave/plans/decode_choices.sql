-- Labels of coded cells: each field's first dictionary entry's choice list,
-- parts split on '|', code and label split at the first comma and trimmed;
-- a repeated code keeps its first label; an unknown code has a null label.
WITH
-- include: current_cells
,
lists AS (
    SELECT field_name, arg_min(select_choices_or_calculations, field_order) AS choices
    FROM dictionary GROUP BY field_name
),
parts AS (
    SELECT field_name, unnest(string_split(choices, '|')) AS part,
           unnest(range(1, len(string_split(choices, '|')) + 1)) AS pos
    FROM lists WHERE choices IS NOT NULL
),
codes AS (
    SELECT field_name,
           trim(split_part(part, ',', 1), ' ' || chr(9) || chr(13) || chr(10)) AS code,
           arg_min(CASE WHEN strpos(part, ',') > 0
                        THEN trim(substr(part, strpos(part, ',') + 1), ' ' || chr(9) || chr(13) || chr(10)) END,
                   pos) AS label
    FROM parts GROUP BY ALL
)
SELECT c.subject_id, c.event_name, c.variable, c.value, k.label
FROM cells c
JOIN (SELECT field_name FROM lists WHERE choices IS NOT NULL) f ON f.field_name = c.variable
LEFT JOIN codes k ON k.field_name = c.variable AND k.code = c.value
