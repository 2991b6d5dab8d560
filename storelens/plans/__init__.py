"""The reports and batch jobs.

Each report is a function ``(spark, source, **params) -> DataFrame`` where ``source`` is a
folder of table files, ``catalog:<db>`` or a :class:`storelens.Store`.  Parameters default to
the values the analysts use.  Most reports carry a DuckDB statement (a ``*_SQL`` constant
beside the function) that states the same result over the raw tables; the test suite
compares the two.
"""
