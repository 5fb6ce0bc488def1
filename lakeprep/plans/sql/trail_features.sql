SELECT d.file_name,
       json_extract_string(d.doc, '$.features[0].properties.Name') AS feature_name,
       NULLIF(CAST(json_extract(d.doc, '$.features[0].geometry.coordinates') AS VARCHAR), 'null') AS feature_coordinates,
       NULLIF(CAST(json_extract(d.doc, '$.features[0].geometry') AS VARCHAR), 'null') AS geometry,
       m.trail_length,
       NULLIF(CAST(json_extract(d.doc, '$.features[0].properties') AS VARCHAR), 'null') AS feature_properties,
       json_extract_string(d.doc, '$.crs.properties.name') AS specs
FROM (SELECT file_name, CASE WHEN json_valid(document) THEN document END AS doc FROM trail_documents) d
LEFT JOIN (SELECT * FROM {{geojson_measures}} x WHERE feature_index = 0) m USING (file_name)
WHERE d.doc IS NOT NULL
