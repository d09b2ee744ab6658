"""Legislators: three nested datasets, joined into one history and normalized into flat tables."""
