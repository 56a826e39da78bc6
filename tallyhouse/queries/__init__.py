"""Predefined queries and jobs over a folder of input tables.

Each takes ``(spark, data_dir)``, reads the raw tables and returns a DataFrame. Queries that write
data use a scratch warehouse that exists for the lifetime of the Spark application. To keep the
output, call the job in :mod:`tallyhouse.plans` with your own output folder.

Queries that need only the star schema also accept a loaded warehouse as ``data_dir``. They then
read its tables instead of cleaning the extracts again, which is recommended in production.

Each module has a companion ``<module>_sql`` with equivalent queries in plain DuckDB SQL. The tests
check that both produce the same results.
"""
