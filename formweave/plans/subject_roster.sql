-- Every subject of a known site with its network and capture system.
WITH ids AS (
    SELECT DISTINCT subject_id FROM redcap_cells
    UNION
    SELECT DISTINCT subjectkey FROM rpms_cells
    WHERE trim(raw_value, ' ' || chr(9) || chr(13) || chr(10)) <> ''
)
SELECT i.subject_id, s.id AS site_id, s.network,
       CASE s.network WHEN 'Pronet' THEN 'REDCap' WHEN 'Prescient' THEN 'RPMS' END AS capture_system
FROM ids i JOIN sites s ON s.id = substr(i.subject_id, 1, 2)
