"""Operators that prepare text for training language models: filters, deduplication, scoring, search and mixing.

The rest of the library does not depend on this package. Its operators run numpy on Arrow batches inside Spark tasks,
so the library must be installed on the executors.
"""
