-- Most frequent date per subject and visit within the first form (by name)
-- that has a candidate date; ties go to the earliest date.
WITH
-- include: current_cells
,
cand AS (
    SELECT subject_id, split_part(event_name, '_arm_', 1) AS visit, form_name,
           CASE WHEN regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(substr(value, 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM routed
    WHERE contains(variable, 'date') AND NOT contains(form_name, 'digital_biomarkers')
),
kept AS (SELECT * FROM cand WHERE d >= DATE '2019-01-01'),
first_form AS (SELECT subject_id, visit, min(form_name) AS form_name FROM kept GROUP BY subject_id, visit),
counted AS (
    SELECT k.subject_id, k.visit, k.form_name, k.d, count(*) AS n
    FROM kept k JOIN first_form f USING (subject_id, visit, form_name)
    GROUP BY k.subject_id, k.visit, k.form_name, k.d
)
SELECT subject_id, visit, form_name, d AS modal_date
FROM counted
QUALIFY row_number() OVER (PARTITION BY subject_id, visit ORDER BY n DESC, d) = 1
