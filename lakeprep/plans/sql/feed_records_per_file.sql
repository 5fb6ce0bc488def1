SELECT file_path,
       CAST(len(string_split(body, CASE WHEN starts_with(file_path, 'feeds/coordination/') THEN '^' ELSE ';' END)) AS BIGINT) AS number_of_rows
FROM product_feed_files
WHERE starts_with(file_path, 'feeds/sizes/') OR starts_with(file_path, 'feeds/product_line/')
   OR starts_with(file_path, 'feeds/coordination/')
