"""End-to-end jobs and reports, one package per dataset.

In each package ``jobs`` writes tables from stages, topics and databases, ``queries`` runs a job or
report over a folder of Parquet inputs, and ``sql`` holds the equivalent DuckDB SQL, which the
tests use as a reference for the query results.
"""
