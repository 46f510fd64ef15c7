"""Runnable jobs, grouped by subject area.

Each job takes a SparkSession and a data directory, passes the input tables to the operators, and returns a DataFrame.
Jobs that write tables also take ``warehouse_dir``. Rerunning with the same directory resumes from its existing state;
if it is omitted, the job starts from an empty warehouse in the shared directory.

Jobs that can be expressed in SQL have a ``<job_name>.sql`` reference query in the same package: see ``definitions``.
"""
