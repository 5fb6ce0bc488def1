SELECT trail_name, trail_length AS length_of_trail FROM {{point_lines}} l
