SELECT gamer_name,
       string_agg(strftime(game_event_ltz, '%Y-%m-%d %H:%M:%S')
                  || CASE WHEN microsecond(game_event_ltz) % 1000000 = 0 THEN ''
                          ELSE '.' || rtrim(lpad(CAST(microsecond(game_event_ltz) % 1000000 AS VARCHAR), 6, '0'), '0') END,
                  ' / ' ORDER BY game_event_ltz) AS login_and_logout
FROM {{logs_enhanced}} e GROUP BY gamer_name
