SELECT sequence_1 AS point_id, trail_name,
       TRY_CAST(latitude AS DECIMAL(11,8)) AS lng,
       TRY_CAST(longitude AS DECIMAL(11,8)) AS lat,
       CAST(TRY_CAST(latitude AS DECIMAL(11,8)) AS VARCHAR) || ' ' || CAST(TRY_CAST(longitude AS DECIMAL(11,8)) AS VARCHAR) AS coord_pair
FROM trail_points
