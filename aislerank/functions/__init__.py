"""Column expressions and the small array kernels that run inside Spark tasks."""
