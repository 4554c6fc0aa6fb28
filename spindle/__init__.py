"""Spindle: daily CNC machining reports for every tenant and day, as Spark jobs.

The package turns a log of machine cycles plus a few small lookup tables into the
three report sheets (summary, detail, breaks), the per-tenant request handling
around them and a delivery outbox. Every function takes and returns DataFrames;
tenants and days are data, never loop variables.
"""

__all__ = ["schemas", "session"]
