"""Built-in queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Each ``<topic>_sql`` module holds DuckDB SQL reference implementations of the queries in
``<topic>``, not optimised for scale. The tests compare the results of the two.
"""
