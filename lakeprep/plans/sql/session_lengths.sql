SELECT gamer_name, login, logout, coalesce(date_diff('minute', login, logout), 0) AS game_session_length
FROM (SELECT gamer_name, game_event_ltz AS login,
             lead(game_event_ltz) OVER (PARTITION BY gamer_name ORDER BY game_event_ltz) AS logout
      FROM {{logs_enhanced}} e) s
