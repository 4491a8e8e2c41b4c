"""Streaming versions of the batch jobs.

Each job starts a Structured Streaming query that writes micro-batches to tables under batch names
that are stable across restarts, so replays are detected and no data is lost or duplicated. Rows can
arrive days late and must still be processed, so no stream uses a watermark that would drop them.
"""
