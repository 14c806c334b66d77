"""Structured Streaming jobs over the update and deactivation feeds.

Records can arrive months late and be redelivered any number of times, so no job uses a watermark
that would drop them. Every batch handler is idempotent, giving exactly-once results on restart.
"""
