WITH RECURSIVE e AS (SELECT DISTINCT user_login AS u, ip_address AS ip FROM {{parsed_logs}} p
                     WHERE user_login IS NOT NULL AND ip_address IS NOT NULL),
pairs AS (SELECT DISTINCT a.u AS x, b.u AS y FROM e a JOIN e b ON a.ip = b.ip),
reach(x, y) AS (SELECT x, y FROM pairs UNION SELECT r.x, p.y FROM reach r JOIN pairs p ON r.y = p.x)
SELECT x AS user_login, min(y) AS group_id, count(DISTINCT y) AS group_size
FROM reach GROUP BY x HAVING count(DISTINCT y) >= 2
