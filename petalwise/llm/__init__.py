"""Operators for preparing language-model training data with Spark.

Each module holds one operator with a general interface over DataFrames and
the table-level job that applies it to a folder of Parquet tables. Nothing
else in the package imports this one.
"""
