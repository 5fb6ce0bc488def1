-- Every feature of every parseable document: its index, feature object, geometry and coordinate lists.
SELECT file_name, feature_index, f, g,
       json_extract_string(g, '$.type') AS kind,
       TRY_CAST(json_extract(g, '$.coordinates') AS DOUBLE[]) AS point,
       TRY_CAST(json_extract(g, '$.coordinates') AS DOUBLE[][]) AS line,
       TRY_CAST(json_extract(g, '$.coordinates') AS DOUBLE[][][]) AS lines,
       TRY_CAST(json_extract(g, '$.coordinates') AS DOUBLE[][][][]) AS polygons
FROM (SELECT file_name, feature_index, f, json_extract(f, '$.geometry') AS g
      FROM (SELECT file_name, i AS feature_index, json_extract(d, '$.features[' || i || ']') AS f
            FROM (SELECT file_name, d, unnest(range(CAST(coalesce(json_array_length(d, '$.features'), 0) AS BIGINT))) AS i
                  FROM (SELECT file_name, CASE WHEN json_valid(document) THEN document END AS d FROM trail_documents) a
                  WHERE d IS NOT NULL) b) c) e
