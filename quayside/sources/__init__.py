"""Data sources: staged files, Parquet inputs, databases and the catalog."""
