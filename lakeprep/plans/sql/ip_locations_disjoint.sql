WITH r AS MATERIALIZED (SELECT * FROM ip_locations WHERE start_ip_int <= end_ip_int),
b AS (SELECT start_ip_int AS lo FROM r UNION SELECT end_ip_int + 1 FROM r),
p AS (SELECT lo, lead(lo) OVER (ORDER BY lo) - 1 AS hi FROM b),
-- Each piece between two borders takes the place of the narrowest range over it.
o AS (SELECT lo, hi, city, region, country, postal_code, timezone,
             row_number() OVER (PARTITION BY lo ORDER BY end_ip_int - start_ip_int, start_ip_int, country NULLS LAST, region NULLS LAST,
                                city NULLS LAST, postal_code NULLS LAST, timezone NULLS LAST) AS choice
      FROM p JOIN r ON lo >= start_ip_int AND lo <= end_ip_int),
f AS (SELECT *, row(city, region, country, postal_code, timezone) AS place FROM o WHERE choice = 1),
g AS (SELECT *, CASE WHEN lag(hi) OVER w = lo - 1 AND lag(place) OVER w IS NOT DISTINCT FROM place THEN 0 ELSE 1 END AS starts FROM f WINDOW w AS (ORDER BY lo)),
n AS (SELECT *, sum(starts) OVER (ORDER BY lo) AS run FROM g)
SELECT min(lo) AS start_ip_int, max(hi) AS end_ip_int, any_value(place[1]) AS city, any_value(place[2]) AS region, any_value(place[3]) AS country,
       any_value(place[4]) AS postal_code, any_value(place[5]) AS timezone
FROM n GROUP BY run
