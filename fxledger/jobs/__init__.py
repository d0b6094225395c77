"""Packaged jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet
dataset per table (``spot_rates.parquet``, ``investor.parquet`` ...).  Jobs
read only the tables and columns they need, run one operator plan, and return
the result DataFrame without collecting it.  Jobs that write take a store
folder as well.
"""
