SELECT country, city, count(*) AS events_estimate
FROM {{logs_enhanced}} e WHERE city IS NOT NULL
GROUP BY country, city
ORDER BY events_estimate DESC, country, city
LIMIT 10
