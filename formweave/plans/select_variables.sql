-- One value per subject and request: the first listed variable that has a
-- cell in the request's form and visit (visits compared exactly).  The
-- requests are the upload-eligibility presence fields.
WITH
-- include: current_cells
,
requests(request_id, form_name, visit, variables) AS (
    VALUES ('chrcrit_part', 'inclusionexclusion_criteria_review', 'screening', ['chrcrit_part']),
           ('guid', 'guid_form', 'screening', ['chrguid_guid', 'chrguid_pseudoguid']),
           ('chrdemo_age_mos', 'sociodemographics', 'baseline',
            ['chrdemo_age_mos_chr', 'chrdemo_age_mos_hc', 'chrdemo_age_mos2']),
           ('chrdemo_sexassigned', 'sociodemographics', 'baseline', ['chrdemo_sexassigned']),
           ('chric_consent_date', 'informed_consent_run_sheet', 'screening', ['chric_consent_date']),
           ('chrdemo_interview_date', 'sociodemographics', 'baseline', ['chrdemo_interview_date'])
),
wanted AS (
    SELECT request_id, form_name, visit, unnest(variables) AS variable,
           unnest(range(len(variables))) AS prio
    FROM requests
)
SELECT r.subject_id, w.request_id, r.variable, r.value
FROM routed r
JOIN wanted w ON w.form_name = r.form_name AND w.visit = split_part(r.event_name, '_arm_', 1)
             AND w.variable = r.variable
QUALIFY row_number() OVER (PARTITION BY r.subject_id, w.request_id ORDER BY w.prio, r.event_name) = 1
