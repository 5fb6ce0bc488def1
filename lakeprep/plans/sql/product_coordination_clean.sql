SELECT replace(nullif(f[1], ''), chr(13) || chr(10), '') AS product_code,
       replace(nullif(f[2], ''), chr(13) || chr(10), '') AS has_matching_sweatsuit
FROM (SELECT string_split(r, '=') AS f
      FROM (SELECT unnest(string_split(body, '^')) AS r FROM product_feed_files
            WHERE starts_with(file_path, 'feeds/coordination/')) a) b
