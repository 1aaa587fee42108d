-- Draw date and binned time-to-freeze of four sample types per subject and event.
WITH
-- include: current_cells
,
wide AS (
    SELECT subject_id, event_name,
           max(CASE WHEN variable = 'chrblood_drawdate' AND regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{1,2}')
                    THEN try_strptime(value, '%Y-%m-%d %H:%M') END) AS draw_date,
           max(CASE WHEN variable = 'chrblood_buffy_freeze' AND regexp_full_match(value, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(value AS DOUBLE) END) AS buffy_minutes,
           max(CASE WHEN variable = 'chrblood_serum_freeze' AND regexp_full_match(value, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(value AS DOUBLE) END) AS serum_minutes,
           max(CASE WHEN variable = 'chrblood_plasma_freeze' AND regexp_full_match(value, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(value AS DOUBLE) END) AS plasma_minutes,
           max(CASE WHEN variable = 'chrblood_wholeblood_freeze' AND regexp_full_match(value, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(value AS DOUBLE) END) AS wholeblood_minutes
    FROM cells GROUP BY subject_id, event_name
)
SELECT subject_id, event_name, draw_date,
       buffy_minutes, CASE WHEN buffy_minutes < 30 THEN 'lt30' WHEN buffy_minutes < 60 THEN '30_60' WHEN buffy_minutes < 90 THEN '60_90'
                           WHEN buffy_minutes < 120 THEN '90_120' WHEN buffy_minutes < 150 THEN '120_150' WHEN buffy_minutes >= 150 THEN 'gt150' END AS buffy_bin,
       serum_minutes, CASE WHEN serum_minutes < 30 THEN 'lt30' WHEN serum_minutes < 60 THEN '30_60' WHEN serum_minutes < 90 THEN '60_90'
                           WHEN serum_minutes < 120 THEN '90_120' WHEN serum_minutes < 150 THEN '120_150' WHEN serum_minutes >= 150 THEN 'gt150' END AS serum_bin,
       plasma_minutes, CASE WHEN plasma_minutes < 30 THEN 'lt30' WHEN plasma_minutes < 60 THEN '30_60' WHEN plasma_minutes < 90 THEN '60_90'
                           WHEN plasma_minutes < 120 THEN '90_120' WHEN plasma_minutes < 150 THEN '120_150' WHEN plasma_minutes >= 150 THEN 'gt150' END AS plasma_bin,
       wholeblood_minutes, CASE WHEN wholeblood_minutes < 30 THEN 'lt30' WHEN wholeblood_minutes < 60 THEN '30_60' WHEN wholeblood_minutes < 90 THEN '60_90'
                           WHEN wholeblood_minutes < 120 THEN '90_120' WHEN wholeblood_minutes < 150 THEN '120_150' WHEN wholeblood_minutes >= 150 THEN 'gt150' END AS wholeblood_bin
FROM wide
WHERE coalesce(buffy_minutes, serum_minutes, plasma_minutes, wholeblood_minutes) IS NOT NULL
