"""Maintenance jobs for stored readings: compaction, backfills, rollups and retention."""
