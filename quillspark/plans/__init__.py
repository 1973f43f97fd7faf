"""Jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir, **parameters)``; the folder holds one
Parquet table per input (``<name>.parquet``).
"""
