"""Quayside: ingest raw files, messages and database tables into curated tables with Spark."""

__version__ = "0.1.0"
