"""Named end-to-end jobs over the event tables.

Every job is a function ``(spark, root) -> DataFrame`` where ``root`` is the
folder holding the tables as ``<name>.parquet``.  Where a job's result can
be stated in plain SQL, the SQL sits beside it as a module constant so that
tests can check the Spark plan against an independent engine.
"""
