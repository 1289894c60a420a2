"""Row-level SQL expression builders.

Each function takes and returns Spark SQL expression strings for ``selectExpr``, ``where`` or ``expr``.
Most are applied to eleven measures at a time, and a string reaches the JVM in one call, whereas a
tree of ``Column`` objects needs hundreds. All of them compile to built-in expressions, never raise
on malformed data, and are independent of the session time zone.
"""
