"""Spatial operators for reprojection, joins and clustering. Joins and clustering use equi-joins on grid cells."""
