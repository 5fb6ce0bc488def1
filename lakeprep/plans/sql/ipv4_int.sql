-- Integer form of the column ip_text when it is a valid dotted IPv4 address, else NULL.
CASE WHEN regexp_full_match(ip_text, '[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}')
      AND TRY_CAST(split_part(ip_text, '.', 1) AS BIGINT) <= 255
      AND TRY_CAST(split_part(ip_text, '.', 2) AS BIGINT) <= 255
      AND TRY_CAST(split_part(ip_text, '.', 3) AS BIGINT) <= 255
      AND TRY_CAST(split_part(ip_text, '.', 4) AS BIGINT) <= 255
     THEN TRY_CAST(split_part(ip_text, '.', 1) AS BIGINT) * 16777216
        + TRY_CAST(split_part(ip_text, '.', 2) AS BIGINT) * 65536
        + TRY_CAST(split_part(ip_text, '.', 3) AS BIGINT) * 256
        + TRY_CAST(split_part(ip_text, '.', 4) AS BIGINT)
END
