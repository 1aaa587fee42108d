-- Drug id, name and class from the choice list of the first medication name
-- field: 'name_CLASS_id' labels give name and class, 'name_id' labels the
-- class UNCATEGORIZED; id 733 is an antibiotic and five ids are forced to OTHER.
WITH choices AS (
    SELECT arg_min(select_choices_or_calculations, field_order) AS c
    FROM dictionary WHERE field_name = 'chrpharm_med1_name'
),
parts AS (SELECT unnest(string_split(c, '|')) AS part FROM choices),
entries AS (
    SELECT CAST(trim(split_part(part, ',', 1), ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) AS med_id,
           trim(substr(part, strpos(part, ',') + 1), ' ' || chr(9) || chr(13) || chr(10)) AS label
    FROM parts WHERE strpos(part, ',') > 0
)
SELECT med_id, split_part(label, '_', 1) AS med_name,
       CASE WHEN med_id = 733 THEN 'ANTIBIOTIC'
            WHEN med_id IN (333, 444, 555, 666, 999) THEN 'OTHER'
            WHEN len(string_split(label, '_')) >= 3 THEN split_part(label, '_', 2)
            ELSE 'UNCATEGORIZED' END AS med_class
FROM entries
