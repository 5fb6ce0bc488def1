SELECT * FROM {{logs_enhanced}} e
UNION ALL
SELECT * FROM {{logs_enhanced}} n WHERE gamer_name IS NULL OR game_event_utc IS NULL OR game_event_name IS NULL
