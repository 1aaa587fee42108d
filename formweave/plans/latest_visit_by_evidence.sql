-- Latest scheduled visit per subject by dated evidence and by completion
-- flags (at least 80% of a visit's non-digital '_complete' cells equal '2').
WITH
-- include: current_cells
,
visit_order(visit, o) AS (
    VALUES ('screening', 1), ('baseline', 2), ('month_1', 3), ('month_2', 4), ('month_3', 5), ('month_4', 6),
           ('month_5', 7), ('month_6', 8), ('month_7', 9), ('month_8', 10), ('month_9', 11), ('month_10', 12),
           ('month_11', 13), ('month_12', 14), ('month_18', 15), ('month_24', 16)
),
dated AS (
    SELECT DISTINCT subject_id, split_part(event_name, '_arm_', 1) AS visit
    FROM routed
    WHERE contains(variable, 'date') AND NOT contains(variable, 'entry_date')
      AND form_name <> 'sociodemographics' AND NOT contains(form_name, 'digital_biomarkers')
      AND regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND CAST(try_strptime(substr(value, 1, 10), '%Y-%m-%d') AS DATE) >= DATE '2019-01-01'
),
by_dates AS (
    SELECT d.subject_id, arg_max(d.visit, o.o) AS by_dates
    FROM dated d JOIN visit_order o USING (visit) GROUP BY d.subject_id
),
flags AS (
    SELECT subject_id, split_part(event_name, '_arm_', 1) AS visit,
           count(*) FILTER (WHERE value = '2') AS ok, count(*) AS n
    FROM cells
    WHERE ends_with(variable, '_complete') AND NOT contains(variable, 'digital_biomarkers')
    GROUP BY ALL
),
by_flags AS (
    SELECT f.subject_id, arg_max(f.visit, o.o) AS by_flags
    FROM flags f JOIN visit_order o USING (visit)
    WHERE f.ok >= 0.8 * f.n
    GROUP BY f.subject_id
)
SELECT s.subject_id, d.by_dates, f.by_flags
FROM (SELECT DISTINCT subject_id FROM redcap_cells) s
LEFT JOIN by_dates d USING (subject_id)
LEFT JOIN by_flags f USING (subject_id)
