SELECT west, east, south, north,
       'POLYGON((' || west || ' ' || north || ', ' || east || ' ' || north || ', ' || east || ' ' || south || ', '
       || west || ' ' || south || ', ' || west || ' ' || north || '))' AS bounding_polygon
FROM (SELECT min(min_eastwest) AS west, max(max_eastwest) AS east, min(min_northsouth) AS south, max(max_northsouth) AS north
      FROM {{trails_and_boundaries}} t) e
