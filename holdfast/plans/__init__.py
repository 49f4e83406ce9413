"""Predefined queries that take a SparkSession and an input directory and return a DataFrame.

Queries that write output also accept `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `.sql` files next to each `queries.py` contain equivalent DuckDB queries.
"""
