"""Built-in queries for every job and report, as functions that take `(spark, folder)` and return a DataFrame.

The dataset folder is never modified. A query that runs a job does so on an isolated copy in the shared folder and
returns the job's stored output. Each module has a `<module>_sql` counterpart with single-node reference SQL, which
the tests compare the results against.
"""
