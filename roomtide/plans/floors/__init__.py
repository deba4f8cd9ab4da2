"""Spatial jobs based on sensor positions within each space."""
