SELECT file_name, CAST(feature_index AS INTEGER) AS feature_index, feature_name, kind AS geometry_type,
       CAST(vertex_count AS INTEGER) AS vertex_count, trail_length,
       min_eastwest, max_eastwest, min_northsouth, max_northsouth
FROM {{geojson_measures}} m
