"""Structured Streaming jobs that update tables incrementally as files arrive.

Late data is never dropped, so there are no watermarks. State that grows over time is stored in tables rather than
executor memory, and each micro-batch rewrites only the affected partitions. Each table commits the latest batch ID
atomically with its data, so replaying a batch after a crash is idempotent.
"""
