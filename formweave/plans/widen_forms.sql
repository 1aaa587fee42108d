-- The guid form widened: one row per subject and event with any of its
-- variables, one column per variable present.
WITH
-- include: current_cells
SELECT subject_id, event_name,
       max(CASE WHEN variable = 'chrguid_guid' THEN value END) AS chrguid_guid,
       max(CASE WHEN variable = 'chrguid_pseudoguid' THEN value END) AS chrguid_pseudoguid
FROM routed WHERE form_name = 'guid_form'
GROUP BY subject_id, event_name
