SELECT log_file_name, log_file_row_id, agent, ip_address FROM {{typed_records}} t WHERE agent IS NOT NULL
