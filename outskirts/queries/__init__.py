"""Predefined queries over a folder of stored tables. Each query is a function taking ``(spark, folder)``.

Queries with an exactly specified result have a matching ``*_SQL`` constant: a DuckDB reference implementation that
follows the definition directly and is not optimized. The tests compare the two results.
"""
