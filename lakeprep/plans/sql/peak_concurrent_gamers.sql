WITH e AS (SELECT DISTINCT gamer_name, game_event_utc, game_event_name FROM {{logs_enhanced}} x WHERE gamer_name IS NOT NULL),
n AS (SELECT *, lead(game_event_name) OVER w AS next_name, lead(game_event_utc) OVER w AS next_utc
      FROM e WINDOW w AS (PARTITION BY gamer_name ORDER BY game_event_utc, game_event_name NULLS FIRST)),
s AS MATERIALIZED (SELECT gamer_name, game_event_utc AS login, next_utc AS logout FROM n WHERE game_event_name = 'login' AND next_name = 'logout'),
-- The number online can only reach a new high at a login or as a day begins.
m AS (SELECT login AS moment FROM s
      UNION SELECT unnest(generate_series(date_trunc('day', min(login)), max(logout), INTERVAL 1 DAY)) FROM s),
o AS (SELECT moment, count(DISTINCT gamer_name) AS online FROM m JOIN s ON login <= moment AND moment < logout GROUP BY moment)
SELECT CAST(moment AS DATE) AS utc_day, max(online) AS peak_gamers, arg_min(moment, (-online, moment)) AS peak_at FROM o GROUP BY 1
