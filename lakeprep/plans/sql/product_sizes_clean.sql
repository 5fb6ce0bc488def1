SELECT v AS sizes_available
FROM (SELECT replace(trim(split_part(r, ',', 1), ' '), chr(13) || chr(10), '') AS v
      FROM (SELECT unnest(string_split(body, ';')) AS r FROM product_feed_files
            WHERE starts_with(file_path, 'feeds/sizes/')) a) b
WHERE v <> ''
