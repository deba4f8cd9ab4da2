"""Structured Streaming jobs. Each runs on a live feed or on the replay of a stored table."""
