-- Blood and saliva vials with a positive volume at the blood visits, where both counts are positive.
WITH
-- include: current_cells
,
vols AS (
    SELECT subject_id, event_name, variable,
           CASE WHEN regexp_full_match(value, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(value AS DOUBLE) END AS v
    FROM cells
    WHERE split_part(event_name, '_arm_', 1) IN ('baseline', 'month_2')
),
counts AS (
    SELECT subject_id, event_name,
           CAST(count(*) FILTER (WHERE v > 0 AND variable IN (
               'chrblood_bc1vol', 'chrblood_pl1vol', 'chrblood_pl2vol', 'chrblood_pl3vol', 'chrblood_pl4vol',
               'chrblood_pl5vol', 'chrblood_pl6vol', 'chrblood_se1vol', 'chrblood_se2vol', 'chrblood_se3vol',
               'chrblood_wb1vol', 'chrblood_wb2vol', 'chrblood_wb3vol')) AS INTEGER) AS blood_vials,
           CAST(count(*) FILTER (WHERE v > 0 AND variable IN (
               'chrsaliva_vol1a', 'chrsaliva_vol1b', 'chrsaliva_vol2a', 'chrsaliva_vol2b',
               'chrsaliva_vol3a', 'chrsaliva_vol3b')) AS INTEGER) AS saliva_vials
    FROM vols GROUP BY subject_id, event_name
)
SELECT * FROM counts WHERE blood_vials > 0 AND saliva_vials > 0
