WITH e AS (SELECT gamer_name, CAST(date_trunc('week', game_event_utc) AS DATE) AS week FROM {{logs_enhanced}} x WHERE gamer_name IS NOT NULL),
c AS (SELECT gamer_name, min(week) AS cohort_week FROM e GROUP BY gamer_name),
s AS (SELECT cohort_week, count(*) AS cohort_gamers FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INT) AS weeks_later, count(DISTINCT gamer_name) AS active_gamers, any_value(cohort_gamers) AS cohort_gamers
FROM e JOIN c USING (gamer_name) JOIN s USING (cohort_week) GROUP BY 1, 2
