WITH e AS (SELECT DISTINCT gamer_name, game_event_utc, game_event_name FROM {{logs_enhanced}} x WHERE gamer_name IS NOT NULL),
n AS (SELECT *, lead(game_event_name) OVER w AS next_name, lead(game_event_utc) OVER w AS next_utc
      FROM e WINDOW w AS (PARTITION BY gamer_name ORDER BY game_event_utc, game_event_name))
SELECT gamer_name,
       count(*) FILTER (WHERE game_event_name = 'login' AND next_name = 'logout') AS sessions,
       coalesce(sum(date_diff('minute', game_event_utc, next_utc)) FILTER (WHERE game_event_name = 'login' AND next_name = 'logout'), 0)::BIGINT AS play_minutes
FROM n GROUP BY gamer_name
