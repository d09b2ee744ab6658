"""Game logs: JSON events enriched with geolocation and local time, and player activity reports."""
