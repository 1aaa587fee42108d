-- The dictionary with every '<...>' tag removed from its text columns.
SELECT field_order,
       regexp_replace(field_name, '<[^>]*>', '', 'g') AS field_name,
       regexp_replace(form_name, '<[^>]*>', '', 'g') AS form_name,
       regexp_replace(field_type, '<[^>]*>', '', 'g') AS field_type,
       regexp_replace(field_label, '<[^>]*>', '', 'g') AS field_label,
       regexp_replace(select_choices_or_calculations, '<[^>]*>', '', 'g') AS select_choices_or_calculations,
       regexp_replace(text_validation_type_or_show_slider_number, '<[^>]*>', '', 'g')
           AS text_validation_type_or_show_slider_number
FROM dictionary
