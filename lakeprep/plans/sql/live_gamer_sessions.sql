WITH e AS (SELECT DISTINCT user_login, datetime_iso8601 AS t, user_event FROM landed_events WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL),
g AS (SELECT *, lag(t) OVER (PARTITION BY user_login ORDER BY t, user_event) AS prev FROM e),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(t) - epoch_us(prev) > 1800000000::BIGINT THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_login ORDER BY t, user_event ROWS UNBOUNDED PRECEDING) AS sid
      FROM g)
SELECT user_login, min(t) AS session_start, max(t) AS session_end, count(*) AS events,
       epoch_us((SELECT max(t) FROM e)) - epoch_us(max(t)) <= 1800000000::BIGINT AS is_open
FROM s GROUP BY user_login, sid
