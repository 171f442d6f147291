"""Whole jobs over a folder of stored tables.

Each job takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.  Jobs
that store tables write them under a fresh run folder inside the shared work
folder (``spark.checkpoint.dir``) and return what they wrote.
"""
