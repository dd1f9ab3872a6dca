"""End-to-end batch jobs over a folder of Parquet tables.

Each job takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame; jobs that keep
tables write them under the shared folder named by ``spark.checkpoint.dir``.
"""
