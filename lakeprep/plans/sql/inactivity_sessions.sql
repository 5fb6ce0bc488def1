WITH e AS (SELECT DISTINCT gamer_name, game_event_utc, game_event_name FROM {{logs_enhanced}} x WHERE gamer_name IS NOT NULL),
g AS (SELECT *, lag(game_event_utc) OVER (PARTITION BY gamer_name ORDER BY game_event_utc, game_event_name) AS prev FROM e),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(game_event_utc) - epoch_us(prev) > 1800000000::BIGINT THEN 1 ELSE 0 END)
                  OVER (PARTITION BY gamer_name ORDER BY game_event_utc, game_event_name ROWS UNBOUNDED PRECEDING) AS sid
      FROM g)
SELECT gamer_name, min(game_event_utc) AS session_start, max(game_event_utc) AS session_end, count(*) AS events
FROM s GROUP BY gamer_name, sid
