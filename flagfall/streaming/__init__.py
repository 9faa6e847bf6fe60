"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns the started query. Spark may replay a micro-batch
after a restart, so all batch writes are idempotent.
"""
