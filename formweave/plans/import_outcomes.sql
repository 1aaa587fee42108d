-- Outcome rows with their value trimmed, minus rows holding an outcome missing code.
SELECT subject_id, form_name, variable, redcap_event_name,
       trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS value, data_type
FROM outcomes
WHERE trim(value, ' ' || chr(9) || chr(13) || chr(10)) NOT IN ('-300', '-900', '03/03/1903', '09/09/1909')
