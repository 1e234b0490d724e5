"""Scalar Spark SQL expression builders.

Each function takes SQL expression strings and returns one for use in ``selectExpr``, ``where``
or ``expr``. Strings are used because the same definitions also back the SQL functions that
table maps call, and because a large expression can be sent to the JVM in a single call.
"""
