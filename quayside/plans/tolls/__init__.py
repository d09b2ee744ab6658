"""Toll traffic: three text file formats joined by line number, and a topic of vehicle passages."""
