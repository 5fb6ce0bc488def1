SELECT log_file_name, log_file_row_id, datetime_iso8601 AS at_utc,
       timezone('America/Los_Angeles', timezone('UTC', datetime_iso8601)) AS at_los_angeles,
       timezone('Africa/Nairobi', timezone('UTC', datetime_iso8601)) AS at_nairobi,
       timezone('Pacific/Funafuti', timezone('UTC', datetime_iso8601)) AS at_funafuti,
       timezone('Asia/Shanghai', timezone('UTC', datetime_iso8601)) AS at_shanghai
FROM {{parsed_logs}} p
WHERE datetime_iso8601 IS NOT NULL
