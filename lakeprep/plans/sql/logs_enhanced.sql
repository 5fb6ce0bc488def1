SELECT p.ip_address, p.user_login AS gamer_name, p.user_event AS game_event_name,
       p.datetime_iso8601 AS game_event_utc, l.city, l.region, l.country, l.timezone AS gamer_ltz_name,
       timezone(l.timezone, timezone('UTC', p.datetime_iso8601)) AS game_event_ltz,
       strftime(timezone(l.timezone, timezone('UTC', p.datetime_iso8601)), '%a') AS dow_name,
       h.tod_name
FROM (SELECT *, {{ipv4_int}} AS ipv4 FROM (SELECT *, ip_address AS ip_text FROM {{parsed_logs}} x) y) p
JOIN ip_locations l ON p.ipv4 BETWEEN l.start_ip_int AND l.end_ip_int
JOIN hour_labels h ON h.hour = hour(timezone(l.timezone, timezone('UTC', p.datetime_iso8601)))
WHERE p.datetime_iso8601 IS NOT NULL AND l.timezone IS NOT NULL
