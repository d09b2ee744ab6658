"""Incremental processing: micro-batch jobs, change streams and message topics."""
