SELECT file_path, CAST(i AS BIGINT) AS line_no, nullif(split_part(parts[i], ',', 1), '') AS c1
FROM (SELECT file_path, parts, unnest(range(1, CAST(len(parts) AS BIGINT) + 1)) AS i
      FROM (SELECT file_path, string_split(body, chr(10)) AS parts FROM product_feed_files) a) b
WHERE NOT (i = len(parts) AND parts[i] = '')
