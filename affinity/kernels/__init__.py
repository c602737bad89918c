"""Vectorised NumPy kernels that run inside Spark tasks on inputs of bounded size."""
