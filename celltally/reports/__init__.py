"""Read-only batch reports.

Each report consists of a DataFrame transformation and an entry point that takes a SparkSession and a data
directory and reads the input tables.
"""
