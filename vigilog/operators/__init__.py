"""Analyses implemented as DataFrame transformations, grouped by domain.

Each domain has a `queries` module that runs the analyses on a directory of tables and defines the equivalent
reference SQL (DuckDB dialect). The tests validate the results against that SQL.
"""
