"""Column expressions shared by the operators: geohash, parsing, geometry, ZIPs."""
