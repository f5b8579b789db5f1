"""Structured Streaming versions of the ingest, hourly delay, journey completion and route registry jobs.

Each job reads feed files as they land in a folder, keeps its progress in a
checkpoint folder, and can be stopped and restarted without losing or
repeating rows.  Run with ``trigger(availableNow=True)`` for incremental
batch runs or with a processing-time trigger for a continuously running job.
"""

__all__ = [
]
