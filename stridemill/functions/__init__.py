"""Row-level expressions.

Expressions that repeat for every channel or centroid are built as SQL strings and passed to Spark in one
call. Building them with the Column API costs one JVM call per operator, which adds seconds per query.
"""
