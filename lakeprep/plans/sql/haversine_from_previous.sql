-- Great-circle metres from (px, py) to (x, y) on a sphere of radius 6,371,008.8 m.
2 * 6371008.8 * asin(sqrt(least(1.0,
    pow(sin(radians(y - py) / 2), 2) + cos(radians(py)) * cos(radians(y)) * pow(sin(radians(x - px) / 2), 2))))
