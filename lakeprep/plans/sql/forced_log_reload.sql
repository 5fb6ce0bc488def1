SELECT log_file_name, log_file_row_id, 1 AS load_no FROM {{typed_records}} a
UNION ALL
SELECT log_file_name, log_file_row_id, 2 AS load_no FROM {{typed_records}} b
