SELECT feature_name, min_eastwest, max_eastwest, min_northsouth, max_northsouth, trail_length FROM {{document_first_features}} a
UNION ALL
SELECT trail_name, min_eastwest, max_eastwest, min_northsouth, max_northsouth, trail_length FROM {{point_lines}} b
