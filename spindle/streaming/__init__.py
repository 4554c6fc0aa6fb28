"""Structured Streaming forms of the cycle load, detail refresh and request handling.

Every stream reads files as they land, keeps its progress in a checkpoint under
the shared checkpoint folder and writes each micro-batch idempotently, so a
restart after a failure neither loses nor repeats rows.
"""
