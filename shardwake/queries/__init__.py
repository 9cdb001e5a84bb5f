"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries run the library's jobs on the full tables in that directory with default settings. Job output is written
to a new directory under ``spark.checkpoint.dir``; call the job directly to choose the destination.
"""
