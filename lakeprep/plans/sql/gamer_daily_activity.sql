SELECT gamer_name, local_day, count(*) AS events, min(first_ltz) AS first_event_ltz, max(last_ltz) AS last_event_ltz,
       (SELECT string_agg(DISTINCT c.country, ', ' ORDER BY c.country) FROM {{logs_enhanced}} c
        WHERE c.gamer_name = d.gamer_name AND CAST(c.game_event_ltz AS DATE) = d.local_day) AS countries
FROM (SELECT gamer_name, CAST(game_event_ltz AS DATE) AS local_day, game_event_utc, game_event_name,
             min(game_event_ltz) AS first_ltz, max(game_event_ltz) AS last_ltz
      FROM {{logs_enhanced}} e WHERE gamer_name IS NOT NULL
      GROUP BY gamer_name, CAST(game_event_ltz AS DATE), game_event_utc, game_event_name) d
GROUP BY gamer_name, local_day
