"""NumPy kernels that run inside Spark tasks, each on a bounded subset of the data."""
