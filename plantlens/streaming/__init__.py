"""Structured Streaming jobs over the plant feeds.

Each job reads a landing folder of feed files with the feed's declared
schema, keeps its progress and operator state in a checkpoint folder, and
appends to a table that readers merge: a micro-batch that is replayed after a
failure replaces its own rows, so results are exactly once across restarts.
``trigger="available"`` processes everything that has landed and stops,
which is how a scheduled job or a test drives a stream to completion.
"""
