-- Valid stage records (text is a JSON object), each (file, row) once, with typed fields.
SELECT log_file_name, log_file_row_id, file_last_modified,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.datetime_iso8601'),
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
            THEN TRY_CAST(replace(json_extract_string(j, '$.datetime_iso8601'), 'T', ' ') AS TIMESTAMP)
       END AS datetime_iso8601,
       json_extract_string(j, '$.ip_address') AS ip_address,
       json_extract_string(j, '$.user_event') AS user_event,
       json_extract_string(j, '$.user_login') AS user_login,
       json_extract_string(j, '$.agent') AS agent
FROM (SELECT log_file_name, log_file_row_id, file_last_modified,
             CASE WHEN json_valid(raw_log) THEN CASE WHEN json_type(raw_log) = 'OBJECT' THEN raw_log END END AS j
      FROM (SELECT DISTINCT log_file_name, log_file_row_id, file_last_modified, raw_log FROM log_records) d) v
WHERE j IS NOT NULL
