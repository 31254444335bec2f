"""Predefined queries that each take a Spark session and a raw store folder.

Queries never modify that folder. Store writes go to a branch of the store, and published tables go
to the given ``warehouse``, or to scratch space by default.

The ``*_SQL`` constants hold the equivalent DuckDB SQL, over views named after the tables. For
estimates and models, they return the exact values or the labelled data instead. The test suite
compares each query against its reference SQL.
"""
