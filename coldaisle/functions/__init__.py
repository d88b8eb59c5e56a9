"""Scalar SQL expression builders.

Each function takes Spark SQL expression strings and returns one for use in ``selectExpr``, ``where`` or
``pyspark.sql.functions.expr``. The expressions use only built-in functions, never fail on malformed input
under ANSI mode, and do not depend on the session time zone.
"""
