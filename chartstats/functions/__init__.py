"""Scalar expression builders that take and return Spark SQL strings.

Pass the results to ``selectExpr``, ``where``, ``F.expr`` or ``spark.sql``. The expressions use only
built-in functions, so they run within whole-stage code generation, and each is sent to the JVM in
a single call regardless of its size.
"""
