-- Per feature: type, name, vertex count, length and bounds.
SELECT file_name, feature_index, json_extract_string(f, '$.properties.Name') AS feature_name, kind,
       coalesce(len(v), 0) AS vertex_count,
       CASE WHEN kind = 'LineString' THEN list_transform([line], lambda c: {{list_path_length}})[1]
            WHEN kind = 'MultiLineString' THEN coalesce(list_sum(list_transform(lines, lambda c: {{list_path_length}})), 0.0)
            WHEN kind = 'Point' THEN 0.0 END AS trail_length,
       list_min(list_transform(v, lambda q: q[1])) AS min_eastwest,
       list_max(list_transform(v, lambda q: q[1])) AS max_eastwest,
       list_min(list_transform(v, lambda q: q[2])) AS min_northsouth,
       list_max(list_transform(v, lambda q: q[2])) AS max_northsouth
FROM (SELECT *, CASE WHEN kind = 'Point' THEN CASE WHEN point IS NOT NULL THEN [point] END
                     WHEN kind IN ('LineString', 'MultiPoint') THEN line
                     WHEN kind IN ('MultiLineString', 'Polygon') THEN flatten(lines)
                     WHEN kind = 'MultiPolygon' THEN flatten(flatten(polygons)) END AS v
      FROM {{geojson_shapes}} s) t
