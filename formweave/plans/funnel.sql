-- Shared common table expressions: the recruitment funnel of every
-- form-system subject (needs current_cells, schedule_cohorts, form_status).
consented AS (
    SELECT DISTINCT subject_id FROM cells
    WHERE variable = 'chric_consent_date' AND regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(value, '%Y-%m-%d') IS NOT NULL
),
included AS (
    SELECT subject_id, CASE value WHEN '1' THEN true WHEN '0' THEN false END AS included
    FROM cohort_cells WHERE variable = 'chrcrit_included'
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY vo, event_name) = 1
),
converted AS (
    SELECT subject_id,
           bool_or(variable = 'chrconv_conv' AND value = '1')
           OR bool_or(variable = 'chrconv_interview_date' AND regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      AND coalesce(year(CAST(try_strptime(value, '%Y-%m-%d') AS DATE)) >= 1950, false)) AS converted
    FROM cells GROUP BY subject_id
),
baseline AS (
    SELECT subject_id, bool_and(coalesce(complete, false) AND NOT coalesce(missing, false)) AS valid
    FROM status WHERE visit = 'baseline' GROUP BY subject_id
),
funnel AS (
    SELECT s.subject_id, c.subject_id IS NOT NULL AS consented,
           c.subject_id IS NOT NULL AND coalesce(i.included, false) AS positive_screen,
           c.subject_id IS NOT NULL AND coalesce(NOT i.included, false) AS negative_screen,
           coalesce(v.converted, false) OR (c.subject_id IS NOT NULL AND coalesce(i.included, false)
                                            AND coalesce(b.valid, false)) AS recruited
    FROM (SELECT DISTINCT subject_id FROM redcap_cells) s
    LEFT JOIN consented c USING (subject_id)
    LEFT JOIN included i USING (subject_id)
    LEFT JOIN converted v USING (subject_id)
    LEFT JOIN baseline b USING (subject_id)
),
recruitment AS (
    SELECT subject_id, consented, positive_screen, negative_screen, recruited,
           CASE WHEN negative_screen THEN 'negative_screen' WHEN recruited THEN 'recruited'
                WHEN positive_screen THEN 'positive_screen' WHEN consented THEN 'consented' END AS recruitment_status
    FROM funnel
)
