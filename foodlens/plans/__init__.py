"""Whole jobs: read the named tables of a folder, run the operators, write outputs, return the result.

Each job function takes ``(spark, tables_dir)`` plus optional output locations.  Outputs the
caller does not name go below the shared folder in ``spark.checkpoint.dir``.  Jobs that are
submitted on their own also have a command line in ``foodlens.plans.submit``.
"""
