"""Predefined queries over a folder of the standard tables.

Each takes a SparkSession and the folder path, and returns a DataFrame. Queries that run a full job
write its output to a new folder under `spark.checkpoint.dir`; call the job in `rosterlink.plans` or
`rosterlink.streaming` directly to set the output folder and other parameters.
"""
