SELECT trail_name, 'LINESTRING(' || string_agg(coord_pair, ',' ORDER BY point_id) || ')' AS my_linestring
FROM {{trail_points_clean}} c GROUP BY trail_name
