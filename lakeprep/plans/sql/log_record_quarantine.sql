SELECT DISTINCT log_file_name, log_file_row_id, raw_log
FROM log_records
WHERE NOT CASE WHEN json_valid(raw_log) THEN json_type(raw_log) = 'OBJECT' ELSE false END
