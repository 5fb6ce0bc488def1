SELECT start_ip, end_ip, start_ip_int, end_ip_int, city, region, country, timezone
FROM ip_locations, (SELECT {{ipv4_int}} AS v FROM (SELECT '1.0.0.0' AS ip_text) a) q
WHERE start_ip_int <= q.v AND q.v <= end_ip_int
