SELECT file_path, record_no,
       nullif(trim(f[1], ' '), '') AS c1,
       nullif(trim(f[2], ' '), '') AS c2,
       nullif(trim(f[3], ' '), '') AS c3,
       nullif(trim(f[4], ' '), '') AS c4,
       nullif(trim(f[5], ' '), '') AS c5,
       nullif(trim(f[6], ' '), '') AS c6,
       nullif(trim(f[7], ' '), '') AS c7,
       nullif(trim(f[8], ' '), '') AS c8,
       nullif(trim(f[9], ' '), '') AS c9,
       nullif(trim(f[10], ' '), '') AS c10,
       nullif(trim(f[11], ' '), '') AS c11
FROM (SELECT file_path, CAST(i AS BIGINT) AS record_no, string_split(parts[i], '|') AS f
      FROM (SELECT file_path, parts, unnest(range(1, CAST(len(parts) AS BIGINT) + 1)) AS i
            FROM (SELECT file_path, string_split(body, ';') AS parts FROM product_feed_files
                  WHERE starts_with(file_path, 'feeds/product_line/')) a) b) c
