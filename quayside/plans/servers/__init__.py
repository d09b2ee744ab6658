"""Text files collected from servers: web access logs and account lists."""
