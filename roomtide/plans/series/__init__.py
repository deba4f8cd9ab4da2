"""Time series jobs per sensor or space."""
