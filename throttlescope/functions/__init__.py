"""Scalar and aggregate expressions that run entirely in the JVM.

Expressions are Spark SQL strings for use with `selectExpr`, `where`, `F.expr` or `spark.sql`. Each
is sent to the JVM in a single call, whereas the Column API makes several calls per operator.
Arguments are column names or other self-contained expressions.
"""
