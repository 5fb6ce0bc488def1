SELECT ip_address,
       CASE WHEN v IS NOT NULL THEN ip_address END AS host,
       CASE WHEN v IS NOT NULL THEN 4 END AS family,
       v AS ipv4,
       v - (v % 65536) AS join_key
FROM (SELECT ip_address, {{ipv4_int}} AS v
      FROM (SELECT DISTINCT ip_address, ip_address AS ip_text FROM {{parsed_logs}} p WHERE ip_address IS NOT NULL) a) b
