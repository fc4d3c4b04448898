"""Table-level queries: each function takes ``(spark, tables_dir)``, reads the
project tables from that folder and returns the result DataFrame.

Modules group the queries by subject; where a query's result can be stated
in SQL, a ``*_SQL`` constant beside it gives that statement for DuckDB over
the same tables (registered as views under their table names), which the
tests compare against.
"""
