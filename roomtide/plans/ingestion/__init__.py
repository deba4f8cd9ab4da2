"""Ingestion of the raw gateway log into topics and the readings table."""
