WITH n AS (SELECT trail_name, count(*)::INT AS vertex_count FROM {{trail_points_clean}} c WHERE lng IS NOT NULL AND lat IS NOT NULL GROUP BY 1)
SELECT trail_name, vertex_count, trail_length, min_eastwest, max_eastwest, min_northsouth, max_northsouth
FROM {{point_lines}} l LEFT JOIN n USING (trail_name)
