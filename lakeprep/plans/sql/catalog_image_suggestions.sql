WITH u AS (SELECT DISTINCT direct_url, lower(regexp_extract(direct_url, '[^/]*$')) AS name FROM catalog_products
           WHERE direct_url IS NOT NULL AND substring(direct_url, 54, 50) NOT IN (SELECT relative_path FROM image_files)),
f AS (SELECT DISTINCT relative_path, lower(regexp_extract(relative_path, '[^/]*$')) AS name FROM image_files
      WHERE relative_path NOT IN (SELECT substring(direct_url, 54, 50) FROM catalog_products WHERE direct_url IS NOT NULL)),
p AS (SELECT direct_url, relative_path, CAST(levenshtein(u.name, f.name) AS INT) AS distance FROM u, f WHERE u.name != '' AND f.name != '')
SELECT direct_url, relative_path, distance FROM p WHERE distance <= 2
QUALIFY distance = min(distance) OVER (PARTITION BY direct_url)
