WITH placed AS (
    SELECT gamer_name, game_event_utc, game_event_name, min(country) AS country
    FROM {{logs_enhanced}} e
    WHERE gamer_name IS NOT NULL
    GROUP BY gamer_name, game_event_utc, game_event_name
    HAVING count(DISTINCT country) = 1
),
paired AS (
    SELECT *, lead(game_event_utc) OVER w AS next_utc, lead(country) OVER w AS next_country
    FROM placed WINDOW w AS (PARTITION BY gamer_name ORDER BY game_event_utc, game_event_name)
)
SELECT gamer_name, game_event_utc AS from_utc, country AS from_country, next_utc AS to_utc, next_country AS to_country,
       date_diff('minute', game_event_utc, next_utc) AS minutes_between
FROM paired
WHERE next_country <> country
