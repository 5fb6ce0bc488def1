WITH r AS MATERIALIZED (SELECT user_login AS gamer, datetime_iso8601 AS event_time FROM {{typed_records}} x),
e AS (SELECT gamer FROM (SELECT * FROM r UNION ALL SELECT user_login, datetime_iso8601 FROM landed_events) WHERE gamer IS NOT NULL
      GROUP BY gamer HAVING max(event_time) < TIMESTAMP '2026-03-01 00:00:00'),
a AS (SELECT 'raw' AS layer, gamer FROM r UNION ALL SELECT 'landed', user_login FROM landed_events UNION ALL SELECT 'enhanced', gamer_name FROM {{logs_enhanced}} y)
SELECT layer, count(e.gamer) AS rows_removed, count(*) - count(e.gamer) AS rows_left, count(DISTINCT e.gamer) AS gamers_removed
FROM a LEFT JOIN e ON a.gamer = e.gamer GROUP BY layer
