"""Device telemetry pipelines that flatten nested JSON documents into tables."""
