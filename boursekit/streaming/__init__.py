"""Structured Streaming jobs that update tables incrementally as files land.

Late data must never be dropped, so there is no watermark, and without one Spark's state
store would grow without bound. State is stored in date-partitioned tables instead, and
each micro-batch appends only the affected keys. Updates are idempotent, so at-least-once
batch delivery produces exactly-once results.
"""
