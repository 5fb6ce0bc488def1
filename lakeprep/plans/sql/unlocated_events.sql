WITH p AS (SELECT *, {{ipv4_int}} AS v FROM (SELECT *, ip_address AS ip_text FROM {{parsed_logs}} x) y),
m AS (SELECT p.log_file_name, p.log_file_row_id, count(l.start_ip_int) AS n, count(l.timezone) AS z
      FROM p LEFT JOIN ip_locations l ON p.v BETWEEN l.start_ip_int AND l.end_ip_int
      GROUP BY p.log_file_name, p.log_file_row_id)
SELECT log_file_name, log_file_row_id, ip_address, reason
FROM (SELECT p.log_file_name, p.log_file_row_id, p.ip_address,
             CASE WHEN p.datetime_iso8601 IS NULL THEN 'no_time'
                  WHEN p.v IS NULL THEN 'invalid_address'
                  WHEN m.n = 0 THEN 'no_range'
                  WHEN m.z = 0 THEN 'no_timezone' END AS reason
      FROM p JOIN m USING (log_file_name, log_file_row_id)) q
WHERE reason IS NOT NULL
