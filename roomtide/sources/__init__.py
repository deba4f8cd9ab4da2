"""Data sources and sinks: stored tables, text files, Kafka topics and scratch space."""
