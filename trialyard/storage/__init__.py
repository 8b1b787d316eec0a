"""Storage for job results: shared scratch space and atomically committed tables."""
