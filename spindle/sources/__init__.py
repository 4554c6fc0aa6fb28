"""Readers for the report's input tables and the cycle-log landing table."""
