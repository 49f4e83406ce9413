"""Row-level expressions.

Each function takes and returns Spark SQL strings, for use with `selectExpr` or `functions.expr`.
The tables are wide, and SQL strings need one JVM call per column rather than one per operator.
"""
