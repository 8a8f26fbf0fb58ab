"""Named jobs over a folder of sales tables, one function per job.

Each job takes a Spark session and the folder holding the tables
(``sale_docs.parquet``, ``rep_roster.parquet``, ...) and returns a DataFrame.
Jobs that change a collection write the result to a new folder under the
session's checkpoint directory and return it read back. Where a job's result
can be stated in SQL, a ``*_SQL`` constant next to it gives that statement
(DuckDB dialect, tables as views under their own names); the tests compare the
two.
"""
