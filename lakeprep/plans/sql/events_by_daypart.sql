SELECT country, dow_name, tod_name, count(*) AS events, count(DISTINCT gamer_name) AS gamers
FROM {{logs_enhanced}} e GROUP BY country, dow_name, tod_name
