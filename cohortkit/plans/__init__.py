"""Jobs: functions that take a SparkSession and a data directory and return a DataFrame.

Jobs that write tables also accept `output_dir`, which defaults to a new directory under the
cluster's shared directory. Each `*_sql` module contains DuckDB reference queries that define the
expected output of the jobs in the corresponding module.
"""
