"""NumPy routines that run on a batch of vectors within a Spark task."""
