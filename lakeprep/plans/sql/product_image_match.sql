SELECT p.color_or_style, p.direct_url, p.price, i.size AS image_size, i.last_modified AS image_last_modified
FROM catalog_products p JOIN image_files i ON i.relative_path = substring(p.direct_url, 54, 50)
