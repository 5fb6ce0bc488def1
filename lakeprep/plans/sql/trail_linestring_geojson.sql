SELECT trail_name AS feature_name,
       '{"coordinates":[' || string_agg('[' || CAST(lng AS VARCHAR) || ',' || CAST(lat AS VARCHAR) || ']', ',' ORDER BY point_id)
       || '],"type":"LineString"}' AS geometry
FROM {{trail_points_clean}} c GROUP BY trail_name
