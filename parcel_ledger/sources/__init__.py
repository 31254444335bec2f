"""Storage I/O for drop folders, the raw store and published tables."""
