SELECT topic, msg_offset, message,
       CASE WHEN is_blank(message) THEN 'blank_message'
            WHEN field IS NULL THEN 'missing_field'
            WHEN is_blank(field) THEN 'blank_field'
            ELSE 'bad_number' END AS reason
FROM required_fields WHERE NOT accepted
