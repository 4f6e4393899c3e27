"""End-to-end jobs over stored tables.

Each public job takes ``(spark, data_dir)`` - the folder holding the Parquet
tables - and returns a DataFrame; nothing runs until the result is used.
"""
