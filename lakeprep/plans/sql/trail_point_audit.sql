SELECT trail_name, CAST(sum(copies) AS BIGINT) AS points, CAST(sum(usable) AS BIGINT) AS usable_points,
       CAST(count(*) FILTER (WHERE copies > 1) AS BIGINT) AS repeated_point_ids,
       CAST(sum(no_elevation) AS BIGINT) AS missing_elevations,
       min(low) AS min_elevation, max(high) AS max_elevation
FROM (SELECT trail_name, sequence_1, count(*) AS copies,
             count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS usable,
             count(*) FILTER (WHERE elevation IS NULL) AS no_elevation,
             min(elevation) AS low, max(elevation) AS high
      FROM trail_points GROUP BY trail_name, sequence_1) p
GROUP BY trail_name
