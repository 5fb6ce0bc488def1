SELECT tod_name, string_agg(CAST(hour AS VARCHAR), ',' ORDER BY hour) AS hours FROM hour_labels GROUP BY tod_name
