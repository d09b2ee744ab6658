"""Data sinks: tables, landing tables and file exports."""
