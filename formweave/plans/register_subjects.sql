-- Subjects of both feeds with their site and network; a CSV-only subject
-- needs at least one non-blank cell.
WITH ids AS (
    SELECT DISTINCT subject_id FROM redcap_cells
    UNION
    SELECT DISTINCT subjectkey FROM rpms_cells
    WHERE trim(raw_value, ' ' || chr(9) || chr(13) || chr(10)) <> ''
)
SELECT i.subject_id, substr(i.subject_id, 1, 2) AS site_id, s.network
FROM ids i LEFT JOIN sites s ON s.id = substr(i.subject_id, 1, 2)
