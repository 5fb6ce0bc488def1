WITH r AS MATERIALIZED (SELECT *, row_number() OVER () AS rid FROM ip_locations)
SELECT start_ip_int, end_ip_int, city, country, 'inverted' AS issue FROM r WHERE start_ip_int > end_ip_int
UNION ALL
SELECT a.start_ip_int, a.end_ip_int, a.city, a.country, 'overlap' AS issue
FROM r a
WHERE a.start_ip_int <= a.end_ip_int
  AND EXISTS (SELECT 1 FROM r b
              WHERE b.rid <> a.rid AND b.start_ip_int <= b.end_ip_int
                AND b.start_ip_int <= a.end_ip_int AND a.start_ip_int <= b.end_ip_int)
