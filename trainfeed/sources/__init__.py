"""Table readers and shared storage for caches and results."""
