"""Runnable jobs over a data folder.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` (one Parquet table per name) and returns a DataFrame.
"""
