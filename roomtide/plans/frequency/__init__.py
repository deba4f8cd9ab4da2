"""Batch jobs that detect unusually frequent temperatures in stored data."""
