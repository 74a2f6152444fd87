"""Row-level column expressions. Like ``pyspark.sql.functions``, they take columns or column names and return columns.

Each step of building an expression is a JVM call, so long constant expressions are built once and cached.
"""
