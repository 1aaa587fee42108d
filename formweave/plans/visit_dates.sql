-- Earliest and latest date per subject and scheduled visit from date variables.
WITH
-- include: current_cells
,
dated AS (
    SELECT subject_id, split_part(event_name, '_arm_', 1) AS visit,
           CASE WHEN regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(substr(value, 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM routed
    WHERE contains(variable, 'date') AND NOT contains(variable, 'entry_date')
      AND form_name <> 'sociodemographics' AND NOT contains(form_name, 'digital_biomarkers')
)
SELECT subject_id, visit, min(d) AS earliest_date, max(d) AS latest_date
FROM dated
WHERE d >= DATE '2019-01-01'
  AND visit IN ('screening', 'baseline', 'month_1', 'month_2', 'month_3', 'month_4', 'month_5', 'month_6',
                'month_7', 'month_8', 'month_9', 'month_10', 'month_11', 'month_12', 'month_18', 'month_24')
GROUP BY subject_id, visit
