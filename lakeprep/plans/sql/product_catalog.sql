SELECT m.color_or_style, m.direct_url, m.price, m.image_size, m.image_last_modified, s.sizes_available
FROM {{product_image_match}} m CROSS JOIN {{product_sizes_clean}} s
