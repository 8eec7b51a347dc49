"""Structured Streaming jobs that ingest files as they arrive in a folder.

Each ``start_...`` function returns the running query, and the matching ``read_...`` function returns the current
result. Checkpoints are stored alongside the output, so restarting a job with the same output folder resumes it.
Writes are keyed by batch ID, so replaying a micro-batch after a failure is idempotent.
"""
