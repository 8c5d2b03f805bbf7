"""Input table readers, result writers, and shared storage for intermediate data."""
