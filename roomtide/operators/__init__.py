"""DataFrame transformations shared across jobs.

They are designed for skewed data: one sensor, space or timestamp may hold a third of all rows.
"""
