"""Incrementally maintain tables from incoming extract files with Structured Streaming.

Late records are always accepted, so no watermarks are used: each table converges to its batch
counterpart regardless of how the records are ordered or batched.
"""
