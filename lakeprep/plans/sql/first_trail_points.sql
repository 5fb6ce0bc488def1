SELECT point_id, coord_pair, 'POINT(' || coord_pair || ')' AS trail_point
FROM {{trail_points_clean}} c ORDER BY point_id LIMIT 100
