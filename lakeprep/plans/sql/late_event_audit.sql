SELECT log_file_name, log_file_row_id, datetime_iso8601, file_last_modified,
       ((epoch_us(file_last_modified) - epoch_us(datetime_iso8601)) // 60000000)::BIGINT AS lateness_minutes
FROM {{typed_records}} t
WHERE datetime_iso8601 IS NOT NULL
  AND epoch_us(file_last_modified) - epoch_us(datetime_iso8601) > 3600000000::BIGINT
