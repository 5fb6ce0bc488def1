SELECT log_file_name, log_file_row_id, user_event, user_login, ip_address, datetime_iso8601
FROM {{typed_records}} t
WHERE agent IS NULL
