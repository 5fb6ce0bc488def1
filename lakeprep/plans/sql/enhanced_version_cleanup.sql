SELECT 'enhanced' AS table_name, 0 AS versions_back, count(*) FILTER (WHERE dow_name NOT IN ('Mon', 'Tue', 'Wed')) AS row_count FROM {{logs_enhanced}} a
UNION ALL SELECT 'enhanced', 1, count(*) FILTER (WHERE dow_name NOT IN ('Mon', 'Tue')) FROM {{logs_enhanced}} b
UNION ALL SELECT 'backup', 0, count(*) FROM {{logs_enhanced}} c
