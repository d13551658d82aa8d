"""DataFrame transformations. Operators take and return DataFrames and do not handle paths.

Operators that iterate or reuse a result trigger Spark jobs when called; the others are lazy.
"""
