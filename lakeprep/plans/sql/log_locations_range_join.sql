SELECT p.log_file_name, p.log_file_row_id, p.ip_address, p.user_login,
       l.start_ip_int, l.end_ip_int, l.city, l.region, l.country, l.timezone
FROM (SELECT *, {{ipv4_int}} AS v FROM (SELECT *, ip_address AS ip_text FROM {{parsed_logs}} x) y) p
JOIN ip_locations l ON p.v BETWEEN l.start_ip_int AND l.end_ip_int
