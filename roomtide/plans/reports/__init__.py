"""Reports on places: statistics, time slots and comparisons."""
