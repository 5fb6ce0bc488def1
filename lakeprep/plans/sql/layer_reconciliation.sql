SELECT 'files' AS layer, count(DISTINCT log_file_name) AS row_count FROM log_records
UNION ALL SELECT 'raw', count(*) FROM {{typed_records}} t
UNION ALL SELECT 'parsed', count(*) FROM {{parsed_logs}} p
UNION ALL SELECT 'enhanced', count(*) FROM {{logs_enhanced}} e
