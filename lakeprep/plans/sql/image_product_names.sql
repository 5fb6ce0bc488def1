SELECT relative_path, replace(replace(replace(upper(relative_path), '/', ''), '_', ' '), '.PNG', '') AS product_name
FROM image_files
