"""Incremental jobs on Structured Streaming.

Each job reads its input table as a file stream, keeps its progress in a
checkpoint folder, and writes each micro-batch so that replaying a batch
after a restart overwrites the same output instead of adding to it.
"""
