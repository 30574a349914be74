"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

A query that writes results uses its own warehouse in the cluster's shared directory; use ``clicksieve.plans``
to maintain a persistent warehouse. The ``*_SQL`` constant next to a query is its reference implementation in plain
DuckDB SQL (in UTC). It is written for clarity rather than scale, and the tests check that the results match.
"""
