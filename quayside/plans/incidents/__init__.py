"""Incident reports: CSV ingestion into a typed table with strict validation."""
