"""The analyses, grouped by subject. Each takes DataFrames and returns a lazy DataFrame.

Modules that state their result in SQL also carry that SQL, written for
DuckDB over the raw tables ``trip_data`` and ``fare_data``, as an independent
statement of the same question; the tests run both and compare.
"""
