-- Per trail of the cleaned points: bounds and length of the line through usable points.
WITH p AS (SELECT trail_name, point_id, CAST(lng AS DOUBLE) AS x, CAST(lat AS DOUBLE) AS y
           FROM {{trail_points_clean}} c WHERE lng IS NOT NULL AND lat IS NOT NULL),
s AS (SELECT trail_name, x, y, lag(x) OVER w AS px, lag(y) OVER w AS py
      FROM p WINDOW w AS (PARTITION BY trail_name ORDER BY point_id)),
l AS (SELECT trail_name, min(x) AS min_eastwest, max(x) AS max_eastwest, min(y) AS min_northsouth, max(y) AS max_northsouth,
             coalesce(sum(CASE WHEN px IS NOT NULL THEN {{haversine_from_previous}} END), 0.0) AS trail_length
      FROM s GROUP BY trail_name)
SELECT t.trail_name, l.min_eastwest, l.max_eastwest, l.min_northsouth, l.max_northsouth, l.trail_length
FROM (SELECT DISTINCT trail_name FROM trail_points) t LEFT JOIN l USING (trail_name)
