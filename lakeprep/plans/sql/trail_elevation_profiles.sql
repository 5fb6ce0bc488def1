WITH p AS (SELECT DISTINCT trail_name, sequence_1, elevation FROM trail_points),
s AS (SELECT trail_name, elevation, elevation - lag(elevation) OVER (PARTITION BY trail_name ORDER BY sequence_1) AS step
      FROM p WHERE isfinite(elevation)),
t AS (SELECT trail_name, count(*) AS points, sum(greatest(coalesce(step, 0.0), 0.0)) AS climb_m, sum(greatest(-coalesce(step, 0.0), 0.0)) AS descent_m,
             min(elevation) AS lowest_m, max(elevation) AS highest_m
      FROM s GROUP BY trail_name)
SELECT trail_name, coalesce(points, 0) AS points, climb_m, descent_m, lowest_m, highest_m
FROM (SELECT DISTINCT trail_name FROM trail_points) a LEFT JOIN t USING (trail_name)
