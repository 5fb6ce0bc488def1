WITH RECURSIVE d AS MATERIALIZED (SELECT country, greatest(start_ip_int, 0) AS lo, least(end_ip_int, 4294967295) + 1 AS hi FROM {{ip_locations_disjoint}} x),
g AS (SELECT *, CASE WHEN lag(hi) OVER w = lo THEN 0 ELSE 1 END AS starts FROM d WHERE lo < hi AND country IS NOT NULL WINDOW w AS (PARTITION BY country ORDER BY lo)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY country ORDER BY lo) AS run FROM g),
r AS (SELECT country, min(lo) AS lo, max(hi) AS hi FROM n GROUP BY country, run),
-- From the left, the largest block that may start here and fits, then go on behind it.
b AS (SELECT country, lo AS first, CAST(0 AS BIGINT) AS size, hi, true AS seed FROM r
      UNION ALL
      SELECT country, first + size,
             (SELECT max(CAST(1 AS BIGINT) << k) FROM range(33) t(k) WHERE (first + size) % (CAST(1 AS BIGINT) << k) = 0 AND first + size + (CAST(1 AS BIGINT) << k) <= hi), hi, false
      FROM b WHERE first + size < hi)
SELECT country, concat(first >> 24, '.', (first >> 16) & 255, '.', (first >> 8) & 255, '.', first & 255, '/', 32 - CAST(log2(size) AS INT)) AS block
FROM b WHERE NOT seed
