"""avlflow: bus GPS (automatic vehicle location) analytics on Spark.

Parses and validates raw vehicle readings, routes them by line, matches each
reading to the nearest vertex of its line's route shape, and derives vehicle,
line and feed-quality analytics, in batch and in Structured Streaming.
"""

__all__ = ["schemas", "session"]
