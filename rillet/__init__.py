"""rillet: ordered event and text processing on Spark DataFrames.

Operators take and return DataFrames. Order-sensitive operators (running
aggregates, count windows, sessions, lateness audits) take an explicit order,
because a DataFrame has none, and split every key into time buckets so that a
hot key is spread over many tasks instead of one.
"""

__all__ = ["session"]
