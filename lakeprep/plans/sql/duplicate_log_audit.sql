SELECT user_login, datetime_iso8601, user_event, count(*) AS copies, count(DISTINCT log_file_name) AS files
FROM landed_events
WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL AND user_event IS NOT NULL
GROUP BY user_login, datetime_iso8601, user_event
HAVING count(*) > 1
