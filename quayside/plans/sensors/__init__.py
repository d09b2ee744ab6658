"""Temperature sensors: rolling statistics over each sensor's most recent readings."""
