"""NumPy kernels that process a bounded block of rows within a single task."""
