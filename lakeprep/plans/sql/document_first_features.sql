-- One row per parseable document for its first feature (NULLs when it has none).
SELECT d.file_name, m.feature_name, m.min_eastwest, m.max_eastwest, m.min_northsouth, m.max_northsouth, m.trail_length
FROM (SELECT file_name FROM trail_documents WHERE json_valid(document)) d
LEFT JOIN (SELECT * FROM {{geojson_measures}} x WHERE feature_index = 0) m USING (file_name)
