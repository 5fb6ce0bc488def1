SELECT coalesce(o.relative_path, n.relative_path) AS relative_path,
       CASE WHEN o.relative_path IS NULL THEN 'added' WHEN n.relative_path IS NULL THEN 'removed' ELSE 'rewritten' END AS change,
       o.size AS old_size, n.size AS new_size, o.md5 AS old_md5, n.md5 AS new_md5
FROM image_files_earlier o FULL JOIN image_files n ON o.relative_path = n.relative_path
WHERE o.md5 IS DISTINCT FROM n.md5
