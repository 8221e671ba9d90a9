"""Structured Streaming jobs.

These jobs do not use watermarks, because dropping late records would make load checks report false
positives. Writes are keyed by batch ID, so replaying a micro-batch is idempotent.
"""
