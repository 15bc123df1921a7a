"""NumPy kernels that process one block of bounded size. Spark partitions the data and merges the results."""
