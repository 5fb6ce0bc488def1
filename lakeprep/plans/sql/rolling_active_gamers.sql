WITH e AS MATERIALIZED (SELECT DISTINCT gamer_name, CAST(game_event_utc AS DATE) AS day FROM {{logs_enhanced}} x WHERE gamer_name IS NOT NULL AND game_event_utc IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS utc_day FROM e)
SELECT utc_day, CAST(count(DISTINCT gamer_name) FILTER (day = utc_day) AS DOUBLE) AS gamers_1d,
       CAST(count(DISTINCT gamer_name) FILTER (day > utc_day - 7) AS DOUBLE) AS gamers_7d, CAST(count(DISTINCT gamer_name) AS DOUBLE) AS gamers_28d
FROM d JOIN e ON day BETWEEN utc_day - 27 AND utc_day GROUP BY utc_day
