"""Batch jobs. Each takes DataFrames and an output folder, and publishes one release there.

Jobs can be safely interrupted and rerun at any point: see ``landloom.sources.releases``.
"""
