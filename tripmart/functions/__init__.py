"""Row-level Spark SQL expression builders, for use in ``selectExpr``, ``where``, ``expr`` and ad-hoc SQL."""
