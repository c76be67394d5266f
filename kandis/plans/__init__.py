"""Jobs with the plant's standard parameters, each reading one tables folder.

A job is a function ``(spark, tables_dir) -> DataFrame``.  It scans the tables it
needs with their declared schemas and calls the operators with the parameters the
plant's dashboard and planners use.  Jobs that write tables or reports place them
under the job's state folder (see :mod:`kandis.storage`).  Many jobs carry a
DuckDB query stating the same result, kept beside the job as ``<NAME>_SQL``; the
test suite runs both and compares them.
"""
