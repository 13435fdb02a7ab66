"""NumPy helpers that Spark tasks call on a single image or batch of rows."""
