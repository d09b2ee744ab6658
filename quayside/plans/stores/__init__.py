"""Stores: time travel, backup and restore for a table built from its change log."""
