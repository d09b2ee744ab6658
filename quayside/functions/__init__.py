"""Column expressions for text, numbers, timestamps, IP addresses, JSON values and CSV fields."""
