"""Batch jobs that read inputs, apply the transformations in `libgauge.plans` and commit the results to tables."""
