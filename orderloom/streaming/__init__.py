"""Structured Streaming jobs that incrementally update stored tables.

Each job is a class whose `location` holds its tables and checkpoints. `writers` configures the
stream writers, `runner` starts them, and `read` returns the current result. No job uses a
watermark: late data is never dropped, so results do not depend on arrival order or batching.
"""
