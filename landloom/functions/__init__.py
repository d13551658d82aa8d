"""Column expressions that use only Spark built-ins, so they run inside the JVM.

Parameters typed ``str`` accept a column name or a SQL expression.
"""
