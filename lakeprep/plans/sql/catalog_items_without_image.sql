SELECT p.color_or_style, p.direct_url, p.price,
       CASE WHEN p.direct_url IS NULL THEN 'no_url'
            WHEN NOT starts_with(p.direct_url, 'https://media.shop-example.test/catalog/2026/clothing') THEN 'other_host'
            WHEN EXISTS (SELECT 1 FROM image_files i WHERE lower(i.relative_path) = lower(substring(p.direct_url, 54, 50))) THEN 'extension_case'
            ELSE 'missing_file' END AS reason
FROM catalog_products p
WHERE NOT EXISTS (SELECT 1 FROM image_files i WHERE i.relative_path = substring(p.direct_url, 54, 50))
