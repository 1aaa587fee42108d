-- Study days of interview-date cells counted from the consent date, in the
-- signed, absolute and mirrored conventions, with weekday (Saturday 1) and label.
WITH
-- include: current_cells
,
consent AS (
    SELECT subject_id, CAST(try_strptime(value, '%Y-%m-%d') AS DATE) AS consent_date
    FROM cells
    WHERE variable = 'chric_consent_date' AND regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(value, '%Y-%m-%d') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY
        CASE split_part(event_name, '_arm_', 1) WHEN 'screening' THEN 1 WHEN 'baseline' THEN 2
             WHEN 'month_1' THEN 3 WHEN 'month_2' THEN 4 WHEN 'month_3' THEN 5 WHEN 'month_4' THEN 6
             WHEN 'month_5' THEN 7 WHEN 'month_6' THEN 8 WHEN 'month_7' THEN 9 WHEN 'month_8' THEN 10
             WHEN 'month_9' THEN 11 WHEN 'month_10' THEN 12 WHEN 'month_11' THEN 13 WHEN 'month_12' THEN 14
             WHEN 'month_18' THEN 15 WHEN 'month_24' THEN 16 ELSE 17 END, event_name) = 1
),
dated AS (
    SELECT c.subject_id, c.event_name, c.variable, CAST(try_strptime(c.value, '%Y-%m-%d') AS DATE) AS d, k.consent_date
    FROM cells c JOIN consent k USING (subject_id)
    WHERE contains(c.variable, 'interview_date') AND regexp_full_match(c.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(c.value, '%Y-%m-%d') IS NOT NULL
)
SELECT subject_id, event_name, variable,
       CAST(date_diff('day', consent_date, d) + 1 AS INTEGER) AS signed_day,
       CAST(abs(date_diff('day', d, consent_date)) + 1 AS INTEGER) AS absolute_day,
       CAST(CASE WHEN d < consent_date THEN -(abs(date_diff('day', d, consent_date)) + 1)
                 ELSE abs(date_diff('day', d, consent_date)) + 1 END AS INTEGER) AS mirrored_day,
       CAST((dayofweek(d) + 1) % 7 + 1 AS INTEGER) AS weekday,
       'day' || printf('%04d', abs(date_diff('day', d, consent_date)) + 1) AS day_label
FROM dated
