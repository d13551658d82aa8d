"""Projection, spatial joins and the assembly of lines and polygons."""
