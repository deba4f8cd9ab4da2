"""Fast approximate queries with known error bounds, using sketches and samples."""
