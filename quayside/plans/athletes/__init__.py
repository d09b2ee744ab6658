"""Athlete entries: a database table that is cleaned, aggregated, reloaded and exported."""
