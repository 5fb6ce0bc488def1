SELECT CASE WHEN EXISTS (SELECT 1 FROM {{parsed_logs}} p
                         WHERE p.user_login = e.gamer_name AND p.datetime_iso8601 = e.game_event_utc
                           AND p.user_event = e.game_event_name)
            THEN 'updated' ELSE e.ip_address END AS ip_address,
       gamer_name, game_event_name, game_event_utc, city, region, country, gamer_ltz_name, game_event_ltz, dow_name, tod_name
FROM {{logs_enhanced}} e
