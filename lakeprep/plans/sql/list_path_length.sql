-- Length in metres of the list of positions c (1-based); 0 for one position.
CASE WHEN len(c) >= 2 THEN list_sum(list_transform(range(1, CAST(len(c) AS BIGINT)), lambda i:
        2 * 6371008.8 * asin(sqrt(least(1.0,
            pow(sin(radians(c[i + 1][2] - c[i][2]) / 2), 2)
            + cos(radians(c[i][2])) * cos(radians(c[i + 1][2])) * pow(sin(radians(c[i + 1][1] - c[i][1]) / 2), 2))))))
     WHEN c IS NOT NULL THEN 0.0 END
