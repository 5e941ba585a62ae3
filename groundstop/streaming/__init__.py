"""Structured Streaming jobs that update tables as rows arrive, instead of on a schedule.

Late data is never dropped, so there is no watermark. State is stored in keyed tables, and each
micro-batch rewrites only the affected periods. Conflicts are resolved by row version, which makes
batches idempotent and the result independent of batch boundaries and arrival order.
"""
