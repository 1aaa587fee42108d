-- Shared common table expressions: each subject's schedule cohort.
cohort_cells AS (
    SELECT *, CASE split_part(event_name, '_arm_', 1) WHEN 'screening' THEN 1 WHEN 'baseline' THEN 2
                   WHEN 'month_1' THEN 3 WHEN 'month_2' THEN 4 WHEN 'month_3' THEN 5 WHEN 'month_4' THEN 6
                   WHEN 'month_5' THEN 7 WHEN 'month_6' THEN 8 WHEN 'month_7' THEN 9 WHEN 'month_8' THEN 10
                   WHEN 'month_9' THEN 11 WHEN 'month_10' THEN 12 WHEN 'month_11' THEN 13 WHEN 'month_12' THEN 14
                   WHEN 'month_18' THEN 15 WHEN 'month_24' THEN 16 ELSE 99 END AS vo
    FROM cells
),
part AS (
    SELECT subject_id, value FROM cohort_cells
    WHERE variable = 'chrcrit_part' AND value IN ('1', '2')
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY vo, event_name) = 1
),
first_event AS (
    SELECT subject_id, event_name FROM cohort_cells
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY vo, event_name) = 1
),
cohorts AS (
    SELECT f.subject_id,
           CASE WHEN p.value = '1' THEN 'chr' WHEN p.value = '2' THEN 'hc'
                WHEN ends_with(f.event_name, '_arm_2') THEN 'hc' ELSE 'chr' END AS cohort
    FROM first_event f LEFT JOIN part p USING (subject_id)
),
plan AS (
    SELECT lower(cohort) AS cohort, visit, form_name, CAST(min(pos) AS INTEGER) AS form_ord
    FROM (SELECT cohort, visit, unnest(forms) AS form_name, unnest(range(1, len(forms) + 1)) AS pos FROM schedule)
    GROUP BY ALL
),
due AS (
    SELECT c.subject_id, p.visit, p.form_name, p.form_ord FROM cohorts c JOIN plan p USING (cohort)
)
