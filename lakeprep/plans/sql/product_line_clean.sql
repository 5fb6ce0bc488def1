SELECT replace(nullif(trim(f[1], ' '), ''), chr(13) || chr(10), '') AS product_code,
       replace(nullif(trim(f[2], ' '), ''), chr(13) || chr(10), '') AS headband_description,
       replace(nullif(trim(f[3], ' '), ''), chr(13) || chr(10), '') AS wristband_description
FROM (SELECT string_split(r, '|') AS f
      FROM (SELECT unnest(string_split(body, ';')) AS r FROM product_feed_files
            WHERE starts_with(file_path, 'feeds/product_line/')) a) b
