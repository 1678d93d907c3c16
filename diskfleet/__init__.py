"""diskfleet: hard-disk fleet failure analytics on Spark.

Loads daily disk observations (Parquet, CSV, or the landing feeds) into one
typed table and computes failure reports, rates, lifecycle and sensor
analyses with Spark DataFrames and SQL.
"""
